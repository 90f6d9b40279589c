"""An exact edit distance threshold check, as a column expression that rarely computes the full distance.

The full distance costs O(m * n) in the text lengths. Any alignment gives an upper bound, and for near-duplicates
a tight one can be found in a single pass. Character counts give a lower bound.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shorter words are too common to be reliable anchors for realigning two texts.
_ANCHOR_WORD_BYTES = 4
_MIN_LOOKAHEAD_WORDS = 4
_MAX_LOOKAHEAD_WORDS = 64
_SLICE_WORDS = 6
_MAX_SLICE_BYTES = 500
_EXTRA_BOUNDS_THRESHOLD_BYTES = 150
_ANCHOR_CHARS = 12
# Longer segments with no anchor match are costed as a full replacement.
_MAX_STEPS_PER_SEGMENT = 8


def _word_alignment_upper_bound(words: Column, other_words: Column) -> Column:
    """Return an upper bound on edit distance by greedily aligning equal words and fully replacing each gap.

    Word lengths include the trailing space. The lookahead window grows with the length of the current gap.
    """

    def make_state(n_consumed: Column, gap: Column, cost: Column) -> Column:
        return F.struct(
            n_consumed.alias("n_passed"), gap.alias("gap"), cost.alias("cost")
        )

    def peek_words(state: Column, n_words: Column) -> Column:
        return F.slice(other_words, state["n_passed"] + 1, n_words)

    def cost_after_gap(state: Column, n_other_words: Column) -> Column:
        other_gap = (
            F.length(F.concat_ws("", peek_words(state, n_other_words))) + n_other_words
        )
        return state["cost"] + F.greatest(state["gap"], other_gap)

    def align_word(state: Column, word: Column) -> Column:
        n_consumed = state["n_passed"]
        gap = state["gap"]
        cost = state["cost"]
        unmatched_state = make_state(n_consumed, gap + F.length(word) + 1, cost)
        n_lookahead = F.least(
            _MIN_LOOKAHEAD_WORDS + F.shiftright(gap, 1), F.lit(_MAX_LOOKAHEAD_WORDS)
        )
        match_pos = F.array_position(peek_words(state, n_lookahead), word).cast("int")
        return (
            F.when(
                (gap == 0) & (F.get(other_words, n_consumed) == word),
                make_state(n_consumed + 1, gap, cost),
            )
            .when(F.octet_length(word) < _ANCHOR_WORD_BYTES, unmatched_state)
            .when(
                match_pos > 0,
                make_state(
                    n_consumed + match_pos,
                    F.lit(0),
                    cost_after_gap(state, match_pos - 1),
                ),
            )
            .otherwise(unmatched_state)
        )

    def finish(state: Column) -> Column:
        return cost_after_gap(state, F.size(other_words) - state["n_passed"])

    return F.aggregate(
        words, make_state(F.lit(0), F.lit(0), F.lit(0)), align_word, finish
    )


def _sliced_upper_bound(words: Column, other_words: Column) -> Column:
    """Return an upper bound on edit distance by summing distances over an equal number of slices of each text.

    Works best when many words differ in spelling but few were inserted or deleted.
    """
    n_slices = F.ceil(F.size(words) / _SLICE_WORDS)

    def split_into_slices(tokens: Column) -> Column:
        def slice_start(index: Column) -> Column:
            return (index * F.size(tokens) / n_slices).cast("int")

        def extract_slice(index: Column) -> Column:
            slice_tokens = F.slice(
                tokens,
                slice_start(index) + 1,
                slice_start(index + 1) - slice_start(index),
            )
            return F.concat_ws(" ", slice_tokens, F.lit(""))

        return F.transform(F.sequence(F.lit(0), n_slices - 1), extract_slice)

    def slice_cost(left: Column, right: Column) -> Column:
        is_too_long = F.octet_length(left) > _MAX_SLICE_BYTES
        max_length = F.greatest(F.length(left), F.length(right))
        return (
            F.when(left == right, 0)
            .when(is_too_long, max_length)
            .otherwise(F.levenshtein(left, right))
        )

    return F.aggregate(
        F.zip_with(
            split_into_slices(words), split_into_slices(other_words), slice_cost
        ),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def _anchored_upper_bound(first: Column, second: Column, step: Column) -> Column:
    """Return an upper bound on edit distance by splitting the texts at shared anchors and summing segment distances.

    An anchor is taken from `first` every `step` characters and searched for near its expected position in `second`.
    """

    def align_anchor(state: Column, pos: Column) -> Column:
        def advance_state(other_pos: Column) -> Column:
            lengths = pos - state["place"], other_pos - state["other_place"]
            segment = F.substring(first, state["place"], lengths[0])
            other_segment = F.substring(second, state["other_place"], lengths[1])
            is_too_long = lengths[0] > _MAX_STEPS_PER_SEGMENT * step
            cost = (
                F.when(segment == other_segment, 0)
                .when(is_too_long, F.greatest(*lengths))
                .otherwise(F.levenshtein(segment, other_segment))
            )
            next_state = F.struct(
                pos.alias("place"),
                other_pos.alias("other_place"),
                (state["cost"] + cost).alias("cost"),
            )
            return F.when(other_pos > 0, next_state).otherwise(state)

        anchor = F.substring(first, pos, _ANCHOR_CHARS)
        expected_pos = state["other_place"] + pos - state["place"]
        match_pos = (
            F.when(anchor == "", F.length(second) + 1)
            .when(
                F.substring(second, expected_pos, _ANCHOR_CHARS) == anchor, expected_pos
            )
            .otherwise(
                F.position(
                    anchor,
                    second,
                    F.greatest(expected_pos - 2 * _ANCHOR_CHARS, state["other_place"]),
                )
            )
        )
        return F.transform(F.array(match_pos), advance_state)[0]

    anchor_positions = F.sequence(
        F.lit(1), F.greatest(F.length(first) - _ANCHOR_CHARS, F.lit(1)), step
    )
    initial_state = F.struct(
        F.lit(1).alias("place"), F.lit(1).alias("other_place"), F.lit(0).alias("cost")
    )
    return F.aggregate(
        F.array_append(anchor_positions, F.length(first) + 1),
        initial_state,
        align_anchor,
    )["cost"]


def _char_count_lower_bound(first: Column, second: Column) -> Column:
    """Return a lower bound on edit distance: the longer length minus the shared character count (bag distance)."""

    def count_shared(char: Column) -> Column:
        n_bytes = (
            F.octet_length(text) - F.octet_length(F.replace(text, char))
            for text in (first, second)
        )
        return (F.least(*n_bytes) / F.octet_length(char)).cast("int")

    alphabet = F.array_distinct(F.split(first, ""))
    max_length = F.greatest(F.length(first), F.length(second))
    return F.aggregate(alphabet, max_length, lambda acc, char: acc - count_shared(char))


def _tokenize_pair(first: Column, second: Column) -> Column:
    """Split both texts into words. Wrapping the pair in an array avoids re-splitting at every aggregation step."""
    return F.array(F.array(F.split(first, " "), F.split(second, " ")))


def edit_distance_upper_bound(first: Column, second: Column) -> Column:
    """Return a single-pass upper bound on edit distance that is tight for near-duplicates."""
    return F.transform(
        _tokenize_pair(first, second),
        lambda pair: _word_alignment_upper_bound(pair[0], pair[1]),
    )[0]


def within_edit_distance(first: Column, second: Column, max_edits: Column) -> Column:
    """Check whether two texts are at most `max_edits` apart. Checks run cheapest first and short-circuit."""
    tokenized = _tokenize_pair(first, second)
    both_orders = F.array(F.array(first, second), F.array(second, first))
    shorter_first = F.when(F.length(first) <= F.length(second), both_orders).otherwise(
        F.reverse(both_orders)
    )
    step = F.greatest(
        F.sqrt(F.octet_length(first)).cast("int"), F.lit(4 * _ANCHOR_CHARS)
    )
    exact_check = F.call_function("levenshtein", first, second, max_edits) >= 0
    return (
        F.when(
            F.exists(
                tokenized,
                lambda pair: _word_alignment_upper_bound(pair[0], pair[1]) <= max_edits,
            ),
            True,
        )
        .when(F.octet_length(first) <= _EXTRA_BOUNDS_THRESHOLD_BYTES, exact_check)
        .when(
            F.exists(
                tokenized,
                lambda pair: _sliced_upper_bound(pair[0], pair[1]) <= max_edits,
            ),
            True,
        )
        .when(_char_count_lower_bound(first, second) > max_edits, False)
        .when(
            F.exists(
                shorter_first,
                lambda pair: _anchored_upper_bound(pair[0], pair[1], step) <= max_edits,
            ),
            True,
        )
        .otherwise(exact_check)
    )
