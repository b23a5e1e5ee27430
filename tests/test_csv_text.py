"""CSV text jobs checked against plain-Python versions of the same rules."""

import re
from collections import defaultdict

from tripkit.plans import jobs
from tripkit.sources.tables import read_table

SEPARATOR = re.compile(r',(?=(?:[^"]*"[^"]*")*[^"]*$)')


def split(line):
    return [f[1:-1] if len(f) >= 2 and f[0] == f[-1] == '"' else f for f in SEPARATOR.split(line)]


def infer(values):
    if not values:
        return "string"
    if all(re.fullmatch(r"[+-]?\d+", v) for v in values):
        return "bigint"
    if all(re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", v) for v in values):
        return "double"
    if all(re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", v) for v in values):
        return "timestamp"
    return "string"


def test_infer_csv_types_matches_python(spark, sf001):
    rows = read_table(spark, sf001, "trip_csv_lines").collect()
    headers = {r.source_file: split(r.line) for r in rows if r.line_no == 1}
    values = defaultdict(list)
    for r in rows:
        if r.line_no == 1:
            continue
        fields = split(r.line)
        names = headers[r.source_file]
        if len(fields) == len(names):
            for name, v in zip(names, fields):
                if v != "":
                    values[(r.source_file, name)].append(v)
    expected = {(f, n): infer(values[(f, n)]) for f, names in headers.items() for n in names}
    got = {(r.source_file, r.column_name): r.inferred_type
           for r in jobs.infer_csv_types(spark, sf001).collect()}
    assert got == expected


def test_read_csv_as_text_matches_python(spark, sf001):
    name = "yellow_tripdata_2023-11.csv"
    rows = read_table(spark, sf001, "trip_csv_lines").where(f"source_file = '{name}'").collect()
    header = split(next(r.line for r in rows if r.line_no == 1))
    expected = sorted((tuple(None if v == "" else v for v in split(r.line))
                       for r in rows if r.line_no != 1 and len(split(r.line)) == len(header)), key=repr)
    df = jobs.read_csv_as_text(spark, sf001, name)
    assert df.columns == header
    assert sorted((tuple(r) for r in df.collect()), key=repr) == expected
