"""Delivery files with columns in any order, odd texts and unreadable lines."""

from __future__ import annotations

import datetime as dt

from procurelake.schemas import EXTRACT_TEXT_COLUMNS
from procurelake.sources import delivery_files
from procurelake.sources.extract import read_staging_store

TIME = "2023-01-01T12:00:00.000001Z"
WHEN = dt.datetime(2023, 1, 1, 12, 0, 0, 1)
# Made-up values that a careless reader would change.
ODD = [' a, "b" ', "back\\slash\\", "two\r\nlines\n", "", None, "Ünïcode ş", "\\N", '"', "null", " ", "\\\""]


def quoted(value):
    return "" if value is None else '"' + value.replace('"', '""') + '"'


def test_files_are_loaded_by_their_column_names(spark, tmp_path):
    one, other, none = (tmp_path / name for name in ("one.csv", "other.csv", "empty.csv"))
    lines = [f'{n},3,{TIME},{quoted(v)},{quoted(ODD[-1 - n])}' for n, v in enumerate(ODD)]
    bad = [f"77,3,{TIME}", f"78,3,{TIME},a,b,c", f"x,3,{TIME},a,b", f"79,3,yesterday,a,b", f",3,{TIME},a,b"]
    one.write_bytes("\n".join(["_seq,batch_no,extracted_at,order_ref,supp_email", *lines, *bad, lines[0]]).encode())
    other.write_text(f"order_ref,colour,extracted_at,batch_no,_seq\nPO1,red,{TIME},4,50\nPO1,red,{TIME},4,50\n")
    none.write_text("")
    store, aside = str(tmp_path / "staging"), str(tmp_path / "aside")
    delivery_files.import_delivery_files(spark, map(str, (one, other, none)), store, aside)
    rows = read_staging_store(spark, store).collect()
    want = [(n, 3, v, ODD[-1 - n]) for n, v in enumerate(ODD)]
    want += [want[0], (50, 4, "PO1", None), (50, 4, "PO1", None)]
    key = lambda row: repr(row)
    assert sorted(((r["_seq"], r.batch_no, r.order_ref, r.supp_email) for r in rows), key=key) == sorted(want, key=key)
    assert {r.extracted_at for r in rows} == {WHEN}
    assert all(r[c] is None for r in rows for c in set(EXTRACT_TEXT_COLUMNS) - {"order_ref", "supp_email"})
    found = spark.read.parquet(aside).collect()
    assert {r.file for r in found} == {"one.csv"}
    assert sorted(r.line for r in found)[1:] == sorted(bad)[1:] and len(found) == len(bad)


def test_many_tasks_read_a_file_whose_values_hold_line_breaks(spark, tmp_path):
    # Made-up texts: quotes and line breaks at every place, stray quotes, and one value longer than several blocks.
    texts = [("a\n" * (n % 7) + '"' * (n % 3) + ",\r\n" * (n % 2) + f"{n}", "\n,\"x\"\n" * 400 if n == 50 else str(n)) for n in range(200)]
    lines = [f"{n},3,{TIME},{quoted(a)},{quoted(b)}" for n, (a, b) in enumerate(texts)]
    lines += [f'200,3,{TIME},5" pipe,"6" pipe', f"201,3,{TIME}"]
    path = tmp_path / "large.csv"
    path.write_bytes("\n".join(["_seq,batch_no,extracted_at,order_ref,supp_email", *lines]).encode())
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "700")
    try:
        found = delivery_files.read_delivery_files(spark, [str(path)])
    finally:
        spark.conf.set(name, before)
    assert len(found.inputFiles()) > 5  # one for each task that read records
    good = {r["_seq"]: (r.order_ref, r.supp_email) for r in found.where("unreadable is null").collect()}
    assert good == dict(enumerate([*texts, ('5" pipe', '"6" pipe')]))
    assert [r.unreadable for r in found.where("unreadable is not null").collect()] == [lines[-1]]
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
