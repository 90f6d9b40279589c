SELECT * FROM extended_training
