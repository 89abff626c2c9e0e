import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import words_of
from weirline.llm.arrays import distinct, merge_intervals, sliding_reduce
from weirline.llm.corpus import split_batch
from weirline.llm.words import Words

no_deadline = settings(deadline=None)


@no_deadline
@given(st.lists(st.text("ab \t\n\x0b\x0c\r\x1c\x85\xa0é", max_size=12), max_size=5))
def test_words_are_split_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(["sliced away", *texts], pa.string())[1:])
    buffer, offsets = words.spelled()
    tokens = [
        buffer[start : end - 1].decode() for start, end in zip(offsets, offsets[1:])
    ]
    assert [
        tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == list(map(words_of, texts))


@no_deadline
@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_reduce_covers_every_window(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert sliding_reduce(np.minimum, np.array(values, int), width).tolist() == expected


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6)), max_size=8))
def test_merged_intervals_preserve_coverage_and_are_disjoint(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    merged_starts, merged_ends = merge_intervals(starts, starts + lengths)
    covered = {start + offset for start, length in spans for offset in range(length)}
    assert [
        point
        for interval in zip(merged_starts, merged_ends)
        for point in range(*interval)
    ] == sorted(covered)
    assert (merged_starts[1:] > merged_ends[:-1]).all()


@no_deadline
@given(st.lists(st.sampled_from([0, 1, 7, 2**63, 2**64 - 1])))
def test_distinct_returns_first_occurrence_indices(keys):
    first_indices, inverse = distinct(np.array(keys, np.uint64))
    assert first_indices[inverse].tolist() == [keys.index(key) for key in keys]


def test_split_batch_bounds_size_and_preserves_rows():
    texts = ["", "abc", "x" * 50, "", "defg", "hi", "jklmn", ""]
    batches = [
        batch["text"].to_pylist()
        for batch in split_batch(pa.record_batch({"text": texts}), limit=5)
    ]
    assert sum(batches, []) == texts
    assert all(len("".join(batch[:-1])) <= 5 for batch in batches)
