"""Test that map-side combining, over any number of shuffle hops, never drops a stretch that must be compared."""

from unittest import mock

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from ringlake.llm import stretches
from ringlake.llm.exchange import BucketSpec, make_records

# One list of (content, doc_id) stretches per map task. All stretches share the same anchor.
_SENDERS_STRATEGY = st.lists(
    st.lists(st.tuples(st.integers(1, 4), st.integers(0, 5)), min_size=1),
    min_size=1,
    max_size=4,
)


@settings(max_examples=500, deadline=None, database=None)
@given(_SENDERS_STRATEGY)
@example([[(1, 1), (2, 2), (3, 3)], [(1, 0), (3, 0)]])
def test_map_side_combine_preserves_required_comparisons(partitions):
    combiner, input_rows = stretches._MapSideCombiner(BucketSpec(1, 100, 4)), []
    records = np.zeros(0, stretches._STRETCH_DTYPE)
    with mock.patch.object(stretches, "_CROWD", 1):
        for partition in partitions:
            contents, doc_ids = np.array(partition).T
            starts = len(input_rows) + np.arange(len(partition))
            new_records = make_records(
                stretches._STRETCH_DTYPE,
                content=contents,
                doc_id=doc_ids,
                start=starts,
                anchor=7,
            )
            records, input_rows = (
                combiner(np.concatenate([records, combiner(new_records)])),
                input_rows + partition,
            )
    states = dict(
        stretches._build_classifications(records)[["start", "state"]].tolist()
    )

    first_doc_ids = {
        content: min(
            doc for other_content, doc in input_rows if other_content == content
        )
        for content, _ in input_rows
    }
    needs_comparison = (
        len(set(first_doc_ids.values())) > 1 or stretches._CONTESTED in states.values()
    )
    for start, (content, doc_id) in enumerate(input_rows):
        if doc_id > first_doc_ids[content]:
            assert start in states
        elif needs_comparison or start in states:
            assert states.get(start) == stretches._CONTESTED
