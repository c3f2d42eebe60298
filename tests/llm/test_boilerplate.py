from pyspark.sql import functions as F

from coldtrail.llm.boilerplate import (
    find_boilerplate_lines,
    drop_boilerplate,
    remove_lines,
)
from tests.support import to_multiset, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def test_threshold_counts_only_distinct_sites(spark, no_broadcast):
    rows = [
        *[(1, "menu\nown\n\nmenu", "big")] * 50,
        (2, " menu\t\r\nown\n", "b"),
        (2, "other\nmenu", "b"),
        (3, "menu\n ", "c"),
        (None, "own\nmenu\nMenu", None),
        (4, None, "d"),
        (5, "", "e"),
    ]
    expected = [
        *[(1, "own\n", "big")] * 50,
        (2, "own\n", "b"),
        (2, "other", "b"),
        (None, "own\nMenu", None),
        *rows[-2:],
    ]
    assert to_multiset(
        drop_boilerplate(make_df(spark, DOCUMENTS_SCHEMA, rows), min_sites=3)
    ) == to_multiset(expected)


def test_keeps_original_of_each_boilerplate_only_text(spark, no_broadcast):
    shared_text = " one\r\n\t\ntwo\n"
    originals = [
        *[(2, shared_text, "a")] * 2,
        (2, "two\none", "a"),
        (None, "one", None),
        (6, None, "a"),
        (7, " ", "b"),
    ]
    duplicates = [(None, shared_text, "b"), (3, shared_text, "c"), (4, "two\none", "c")]
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, [*duplicates, *originals, (1, "one\nown\ntwo", "b")]
    )
    assert to_multiset(
        drop_boilerplate(docs, min_sites=3, keep_originals=True)
    ) == to_multiset([*originals, (1, "own", "b")])


def test_threshold_is_exact_with_low_precision_sketches(spark):
    site_counts = [1, 100, *range(290, 311), 900]
    rows = [
        (
            site,
            "\n".join(f"on {n} sites" for n in site_counts if site < n),
            f"site {site}",
        )
        for site in range(900)
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    boilerplate_lines = find_boilerplate_lines(docs, min_sites=300, sketch_bits=7)
    assert sorted(
        row.n_sites for row in boilerplate_lines.filter("exact").collect()
    ) == list(range(300, 311))
    assert boilerplate_lines.filter("NOT exact").count() == 1
    first_doc = remove_lines(docs, boilerplate_lines).filter("doc_id = 0").first()
    assert (first_doc.text.split("\n"), first_doc.n_removed_lines) == (
        [f"on {n} sites" for n in site_counts if n < 300],
        12,
    )


def test_line_shared_by_all_sites_does_not_skew_partitions(
    spark, no_broadcast, no_coalescing, written
):
    rows = [
        (site, f"Accept cookies\nstory {site}", f"site {site}") for site in range(2000)
    ]
    cleaned = drop_boilerplate(make_df(spark, DOCUMENTS_SCHEMA, rows))
    assert to_multiset(cleaned) == to_multiset(
        (site, f"story {site}", source) for site, _, source in rows
    )
    (candidates,) = (df for df in written if "doubtful" in df.columns)
    partition_sizes = [
        row["count"]
        for row in candidates.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == len(rows) and max(partition_sizes) < len(rows) / 3
