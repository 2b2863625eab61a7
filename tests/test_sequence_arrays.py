"""Queries with array results match their DuckDB list statements, element for element."""

from __future__ import annotations

import pytest

from routeseq.plans import feed_tables as ft
from routeseq.plans import stored_tables as st
from routeseq.streaming import feed_streams as fs

from .compare import assert_same, duck
from .conftest import data_dir

CASES = {
    "feed_sequences": (st.feed_sequences, ft.FEED_SEQUENCES_SQL),
    "feed_sequences_lazy": (ft.feed_sequences_lazy, ft.FEED_SEQUENCES_SQL),
    "clip_pad": (ft.clip_pad, ft.CLIP_PAD_SQL),
    "padding_mask": (ft.padding_mask, ft.PADDING_MASK_SQL),
    "pack_sequences": (st.pack_sequences, st.PACK_SEQUENCES_SQL),
    "sequences_from_wide": (st.sequences_from_wide, st.SEQUENCES_FROM_WIDE_SQL),
    "collect_sequences": (st.collect_sequences, st.COLLECT_SEQUENCES_SQL),
    "stream_feed_sequences": (fs.stream_feed_sequences, fs.STREAM_FEED_SEQUENCES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_arrays_match_sql(spark, name, folder):
    query, sql = CASES[name]
    d = data_dir(folder)
    assert_same(query(spark, d), duck(d), sql)
