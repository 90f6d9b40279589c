"""Jobs that write outputs: snow depth estimation, model training and scoring, and incremental table updates."""
