"""Tests that parsed responses are converted to Arrow in small chunks."""

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from civicspark.sources.responses import parse_responses


def test_full_batch_is_not_materialized_as_python_objects(spark, monkeypatch):
    captured_funcs, arrow_udf = [], F.arrow_udf
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda func, schema: captured_funcs.append(func) or arrow_udf(func, schema),
    )
    parse_responses(spark.sql("select '' as body, '' as layer"))
    # Each synthetic response is about 8 kB.
    ring = f"<gml:exterior><gml:posList>{'1 2 ' * 2000}</gml:posList></gml:exterior>"
    bodies = pa.array(
        [f"<all><dvg:kreise><gml:Polygon>{ring}</gml:Polygon></dvg:kreise></all>"]
        * 2000
    )
    layers = pa.array(["dvg:kreise"] * 2000)
    tracemalloc.start()
    try:
        parsed = captured_funcs[0](bodies, layers)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(parsed.field("features").flatten()) == 2000
    assert peak_bytes < bodies.nbytes / 4
