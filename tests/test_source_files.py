"""Input files against their manifest. Damaged files are made up for the test."""

from __future__ import annotations

import hashlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from credit_rows import DAY, credit_tables

from riskfold.plans.files import load_files
from riskfold.plans.run import landing_load
from riskfold.session import new_run_dir
from riskfold.sources.manifest import SPLITTING, file_manifest


def save(spark, base: Path) -> None:
    rows = [(c, "RETAIL", "SE", 3, 200, DAY) for c in range(1, 9)]
    frames = credit_tables(
        spark, borrowers=rows, credit_accounts=[(a, 1 + a % 9, "TERM", 100, 200, 300, DAY) for a in range(30)], collateral_links=[(1, 1, 1)]
    )
    for name in frames.keys() - {"borrowers"}:
        frames[name].coalesce(1).write.parquet(f"{base}/{name}.parquet")
    (base / "borrowers.parquet").mkdir()
    borrowers = pa.Table.from_pandas(frames["borrowers"].toPandas(), preserve_index=False)
    fields = {"customer_id": pa.int64(), "segment": pa.string(), "country": pa.string(), "rating": pa.int32(), "pd_bps": pa.int32(), "reporting_day": pa.int32()}
    borrowers = borrowers.cast(pa.schema(list(fields.items())))
    for name, part in {"a": borrowers.slice(0, 3), "b": borrowers.slice(2, 4), "c": borrowers.slice(6, 1), "d": borrowers.slice(7), "e": borrowers}.items():
        pq.write_table(part, base / f"borrowers.parquet/{name}.parquet")


def test_manifest_has_the_hash_of_every_byte(spark, tmp_path):
    save(spark, tmp_path)
    before = [spark.conf.get(key) for key in SPLITTING]
    found = {(r.table_name, r.file_name): r for r in file_manifest(spark, str(tmp_path), new_run_dir(spark, "hashes")).collect()}
    files = {(p.parent.name.removesuffix(".parquet"), p.name): p for p in tmp_path.glob("*.parquet/*.parquet")}
    assert set(found) == set(files) and [spark.conf.get(key) for key in SPLITTING] == before
    for key, path in files.items():
        content = path.read_bytes()
        assert (found[key].byte_size, found[key].sha256) == (len(content), hashlib.sha256(content).hexdigest())
        assert found[key].row_count == pq.read_metadata(path).num_rows


def test_damaged_files_are_named_and_do_not_stop_the_others(spark, tmp_path):
    save(spark, tmp_path)
    base, borrowers = str(tmp_path), tmp_path / "borrowers.parquet"
    manifest = file_manifest(spark, base, new_run_dir(spark, "hashes"))
    whole = load_files(spark, base, manifest, new_run_dir(spark, "files"))
    assert {r.status for r in whole.collect()} == {"loaded"}
    totals = {r.table_name: tuple(r)[1:] for r in whole.groupBy("table_name").sum("rows_read", "rows_loaded", "rows_quarantined").collect()}
    assert totals == {r.table_name: (r.rows_read, r.rows_loaded, r.rows_quarantined) for r in landing_load(spark, base).collect()}

    listed = spark.createDataFrame(manifest.collect(), manifest.schema)
    (borrowers / "c.parquet").write_bytes((borrowers / "c.parquet").read_bytes()[:-7] + b"\nbroken")
    (borrowers / "new.parquet").write_bytes(b"no Parquet file\n")
    content = (borrowers / "new.parquet").read_bytes()
    pq.write_table(pq.read_table(borrowers / "d.parquet").rename_columns(["id", "segment", "country", "rating", "pd_bps", "reporting_day"]), borrowers / "renamed.parquet")
    renamed = (borrowers / "renamed.parquet").read_bytes()
    (borrowers / "unlisted.parquet").write_bytes(renamed)
    extra = [("new.parquet", 1, content), ("renamed.parquet", 1, renamed)]
    rows = [(name, "borrowers", n, len(data), hashlib.sha256(data).hexdigest(), "customer_id") for name, n, data in extra]
    rows.append(("gone.parquet", "borrowers", 5, 1, "00", "customer_id"))
    listed = listed.selectExpr("file_name", "table_name", "if(file_name = 'e.parquet', 9L, row_count) as row_count", "byte_size", "sha256", "key_columns")
    work_dir = new_run_dir(spark, "files")
    found = load_files(spark, base, listed.union(spark.createDataFrame(rows, listed.schema)), work_dir)
    states = {r.file_name: tuple(r)[2:] for r in found.where("table_name = 'borrowers'").collect()}
    assert states == {
        "a.parquet": ("loaded", 3, 3, 3, 0), "b.parquet": ("loaded", 4, 4, 3, 1), "c.parquet": ("changed", 1, None, None, None),
        "d.parquet": ("loaded", 1, 1, 1, 0), "e.parquet": ("incomplete", 9, None, None, None), "new.parquet": ("unreadable", 1, None, None, None),
        "renamed.parquet": ("unreadable", 1, None, None, None), "unlisted.parquet": ("unlisted", None, None, None, None),
        "gone.parquet": ("missing", 5, None, None, None),
    }
    assert spark.read.parquet(f"{work_dir}/landing/borrowers").count() == 7
    assert [[f.file_name for f in r.files] for r in spark.read.parquet(f"{work_dir}/quarantine/borrowers").collect()] in (
        [["a.parquet", "b.parquet"]], [["b.parquet", "a.parquet"]]
    )
