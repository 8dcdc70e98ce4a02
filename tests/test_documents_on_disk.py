"""Documents written as JSON lines read back as they were, from compressed files."""

from cadence.plans.exports import write_documents


def test_documents_are_compressed_and_read_back(spark, tmp_path):
    rows = [(f"s{i}", '{"domain":"","data":[%s]}' % ",".join(['{"application":"a\\u00e9"}'] * 500)) for i in range(20)]
    frame = spark.createDataFrame(rows, "scope string, document string").coalesce(1)
    write_documents(frame, str(tmp_path / "docs"))
    files = [p for p in (tmp_path / "docs").iterdir() if p.name.startswith("part-")]
    assert sum(p.stat().st_size for p in files) < sum(len(d) for _, d in rows) / 10
    found = spark.read.json(str(tmp_path / "docs")).select("scope", "document.data.application").collect()
    assert sorted((r[0], len(r[1]), r[1][0]) for r in found) == sorted((s, 500, "aé") for s, _ in rows)
