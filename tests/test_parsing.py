"""Parsing of text payloads and series names, and the catalog helpers."""
from sigmawatch.sources import catalog as cat
from sigmawatch.sources import raw_values as raw

# Made-up collector lines for the test; payloads cover every accepted and
# rejected spelling.
LINES = [
    (1, 0, "prod/api/h1/latency_ms", "12.5", 12.5),
    (2, 0, "  PROD/API/H1/LATENCY_MS\t", " -3 ", -3.0),
    (3, 0, "prod/api/h1/latency_ms", "+1.5e3", 1500.0),
    (4, 0, "prod/api/h1/latency_ms", "7E-2", 0.07),
    (5, 0, "prod/api/h1/latency_ms", "1,5", None),
    (6, 0, "prod/api/h1/latency_ms", "١٢", None),
    (7, 0, "prod/api/h1/latency_ms", "１２", None),
    (8, 0, "prod/api/h1/latency_ms", "n/a", None),
    (9, 0, "prod/api/h1/latency_ms", "NaN", None),
    (10, 0, "prod/api/h1/latency_ms", "Infinity", None),
    (11, 0, "prod/api/h1/latency_ms", "", None),
    (12, 0, "prod/api/h1/latency_ms", None, None),
    (13, 0, "prod/api/h1/latency_ms", ".5", None),
    (14, 0, "prod/api/h1/latency_ms", "5.", None),
    (15, 1, "prod/api/h9/latency_ms", "1", None),
    (16, 1, "prod/api/h1/latency_ms", "x" * 5000, None),
]


def test_parse_and_quarantine_partition_lines(spark):
    catalog = spark.createDataFrame([(1, "prod/api/h1/latency_ms")], "series_id long, series_name string")
    lines = spark.createDataFrame([(i, b, n, p) for i, b, n, p, _ in LINES],
                                  "line_id long, batch_no int, series_name string, payload string")
    parsed = {r.line_id: r.value for r in raw.parse_lines(lines, catalog).collect()}
    rejected = {r.line_id: r.reason for r in raw.quarantine_lines(lines, catalog).collect()}
    assert parsed == {i: v for i, _, _, _, v in LINES if v is not None}
    assert set(parsed) | set(rejected) == {i for i, *_ in LINES}
    assert not set(parsed) & set(rejected)
    assert rejected[15] == "unknown_series" and rejected[5] == "bad_payload"


def test_name_parts_and_tags(spark):
    df = spark.createDataFrame(
        [(1, "prod/api/h1/cpu", ["team:a", "team:a", "tier:2", "solo"]),
         (2, "prod/api/h1/cpu/extra/more", []), (3, "a/b", ["x:y:z"])],
        "series_id long, series_name string, tags array<string>")
    parts = {r.series_id: tuple(r)[1:] for r in cat.name_parts(df).collect()}
    assert parts[1] == ("prod", "api", "h1", "cpu", None)
    assert parts[2] == ("prod", "api", "h1", "cpu", "extra/more")
    assert parts[3] == ("a", "b", None, None, None)
    tags = sorted(tuple(r) for r in cat.tag_rows(df).collect())
    assert tags == [(1, "solo", "solo", None), (1, "team:a", "team", "a"), (1, "tier:2", "tier", "2"),
                    (3, "x:y:z", "x", "y:z")]


def test_profile_rules_in_order(spark):
    rows = [(1, 10, 5, 30, 0.1, "draws"), (2, 300, 600, 200, 1.5, "draws"),
            (3, 10, 5, 5, 0.1, "all"), (4, 10, 5, 30, 2.0, "all"), (5, 10, 5, 30, 0.1, "every")]
    df = spark.createDataFrame(rows, "profile_id long, size_s long, slide_s long, ttl_s long, "
                                     "sample_ratio double, sampling string")
    got = {r.profile_id: (r.is_valid, r.reason) for r in cat.profile_validation(df).collect()}
    assert got == {1: (True, None), 2: (False, "slide"), 3: (False, "history"),
                   4: (False, "ratio"), 5: (False, "sampling")}
