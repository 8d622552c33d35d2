"""The pages in these tests are synthetic, and the archives are corrupted on purpose."""

import gzip
import shutil
from collections import Counter

import pytest

from tests.llm.corpora import prose
from tests.support import at, collect_tuples
from tollbook.llm import fixity, warc
from tollbook.sources.local import create_local_df

PAGES = [(n, f"https://example.org/{n}", f"<p>{prose(n, 80)}</p>") for n in range(60)]
SMALL_TREE_OPTIONS = {"range_bytes": 512, "fan_out": 4}


def archive(spark, folder, rows, **options):
    pages_df = create_local_df(
        spark,
        [(*row, "x") for row in rows],
        "page_id bigint, url string, html string, file string",
    )
    return warc.write(pages_df.coalesce(1), str(folder), at("2024-08-31"), **options)


def corrupt_byte(path, offset):
    data = bytearray(path.read_bytes())
    data[offset] ^= 1
    path.write_bytes(data)


@pytest.fixture
def replicas(spark, tmp_path):
    archive(spark, tmp_path / "a", PAGES, file_bytes=15_000)
    return {"a": tmp_path / "a"} | {
        name: shutil.copytree(tmp_path / "a", tmp_path / f"copy é {name}")
        for name in "bc"
    }


def get_page_locations(spark, folder):
    return {
        int(row.headers["page-id"]): (row.file, row.offset)
        for row in warc.read(spark, str(folder)).collect()
    }


def collect_faults(spark, replicas):
    faults_df = fixity.audit(
        spark,
        {name: str(folder) for name, folder in replicas.items()},
        **SMALL_TREE_OPTIONS,
    )
    return set(collect_tuples(faults_df, "page_id", "replica", "fault", "repair_from"))


def test_edge_case_pages_round_trip_as_standard_warc_records(spark, tmp_path):
    rows = [
        (1, None, None),
        (None, "http://x/ü\r\nA: b", "\r\n\r\n"),
        (2, "u", prose(2, 300_000)),
    ]
    rows += [(3, "u", "é")] * 2
    assert collect_tuples(archive(spark, tmp_path / "odd 100%", rows), "records") == [
        (5,)
    ]
    records_df = warc.read(spark, str(tmp_path / "odd 100%")).selectExpr(
        "bigint(headers['page-id'])", "string(block)"
    )
    assert Counter(collect_tuples(records_df)) == Counter(
        (page_id, html or "") for page_id, _, html in rows
    )
    (file,) = (tmp_path / "odd 100%").iterdir()
    assert (
        gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\nWARC-Type: resource\r\n")
        == 5
    )
    with pytest.raises(FileExistsError):
        archive(spark, tmp_path / "odd 100%", rows)


def test_audit_identifies_page_and_replica_for_each_fault_type(spark, replicas):
    assert not collect_faults(spark, replicas)
    locations = get_page_locations(spark, replicas["a"])
    # Corrupt the middle of one record, the magic number of another, and a timestamp field that no checksum covers.
    for replica, page_id, relative_offset in [
        ("a", 7, 100),
        ("b", 20, 0),
        ("c", 41, 4),
    ]:
        corrupt_byte(
            replicas[replica] / locations[page_id][0],
            locations[page_id][1] + relative_offset,
        )
    last_file = replicas["b"] / locations[59][0]
    last_file.write_bytes(last_file.read_bytes()[: locations[59][1]])
    assert collect_faults(spark, replicas) == {
        (7, "a", "corrupt", "b"),
        (20, "b", "corrupt", "a"),
        (41, "c", "altered", "a"),
        (59, "b", "missing", "a"),
    }
    two_replica_faults = collect_faults(spark, {name: replicas[name] for name in "ac"})
    assert two_replica_faults == {
        (7, "a", "corrupt", "c"),
        (41, "a", "disputed", None),
        (41, "c", "disputed", None),
    }


def test_merkle_comparison_traverses_only_mismatched_branches(spark, replicas):
    file, offset = get_page_locations(spark, replicas["a"])[3]
    corrupt_byte(replicas["b"] / file, offset + 50)
    leaves_df, *upper_levels = fixity.build_merkle_trees(
        spark, {name: str(replicas[name]) for name in "ab"}, **SMALL_TREE_OPTIONS
    )
    # Make every leaf differ between replicas, so any leaf visited under a matching node would be reported.
    altered_leaves_df = leaves_df.withColumn(
        "digest", leaves_df["replica"].cast("binary")
    )
    mismatched_df = fixity.find_mismatched_leaves([altered_leaves_df, *upper_levels], 2)
    assert len(upper_levels) > 2 and set(
        collect_tuples(mismatched_df, "file", "parent")
    ) == {(file, offset // 512)}


def test_empty_collections(spark, tmp_path, replicas):
    assert archive(spark, tmp_path / "none", []).isEmpty()
    assert not collect_faults(spark, {"a": tmp_path / "none", "b": tmp_path / "none"})
    assert collect_faults(spark, {"a": replicas["a"], "b": tmp_path / "none"}) == {
        (n, "b", "missing", "a") for n in range(60)
    }
