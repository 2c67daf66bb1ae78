"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeflow.llm.components import connected_components
from gaugeflow.llm.jobs import near_copy_components
from gaugeflow.llm.linking import link_within_groups
from gaugeflow.llm.minhash import SimilaritySettings
from gaugeflow.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from gaugeflow.llm.prefix_filter import group_by_prefixes
from gaugeflow.sources.tables import create_small_df
from tests.compare import assert_same_rows, run_reference_query, rows
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    make_text,
    split_words,
)

pytestmark = pytest.mark.side_by_side


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_dedup(
    records: list[tuple], similarity: SimilaritySettings
) -> list[tuple]:
    width, shingle_sets = similarity.shingle_words, {}
    for doc_id, text in records:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets[doc_id] = {tuple(words[start : start + width]) for start in starts}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
        if x and 100 * len(x & y) >= similarity.percent * len(x | y)
    ]
    roots = reference_connected_components(shingle_sets, edges)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )


def test_sample_matches_reference_query(spark, data_dir):
    assert_same_rows(
        near_copy_components(spark, data_dir),
        run_reference_query(data_dir, "near_copy_components"),
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilaritySettings(), SimilaritySettings(shingle_words=3, percent=85)],
)
def test_matches_brute_force_when_groups_span_many_blocks(as_if_large, similarity):
    base = make_text(120, "base")
    passage = make_text(70, "passage")
    texts = [replace_random_words(base, n % 7, n) for n in range(120)]
    # Pairs that are similar only to each other but share candidate buckets with the large group.
    texts += [
        replace_random_words(replace_random_words(base, 6, f"far{n // 2}"), 1, n)
        for n in range(30)
    ]
    texts += [f"{passage} {make_text(n, n)}" for n in range(40)]
    texts.append(make_text(120, "chain"))
    for step in range(40):
        texts.append(replace_random_words(texts[-1], 2, step))
    random.Random(0).shuffle(texts)
    records = list(enumerate(texts))
    actual = mark_near_duplicates(
        make_documents(as_if_large, records), similarity, block_rows=12
    )
    assert rows(actual) == brute_force_near_dedup(records, similarity)


def test_matches_brute_force_at_threshold_and_on_edge_case_texts(spark):
    first = make_text(102, 1).split()
    second = make_text(103, 2).split()
    long_text = make_text(60_000, 3)
    texts = [first, first[:87], second, second[:87]]
    texts = [" ".join(words) for words in texts] + [
        long_text,
        replace_random_words(long_text, 500, 1),
        long_text[:200_000],
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "Two Words",
        "two\twords ",
        "two",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    records = list(enumerate(texts))
    similarity = SimilaritySettings(shingle_words=3, percent=85)
    actual = rows(mark_near_duplicates(make_documents(spark, records), similarity))
    assert actual == brute_force_near_dedup(records, similarity)
    assert [doc_id for doc_id, _, _, kept in actual if not kept] == [1, 5, 12]


def test_keeps_null_ids_and_treats_rows_with_same_id_as_one_document(spark):
    text_a = make_text(100, 1)
    text_b = make_text(100, 2)
    records = [
        (1, text_a),
        (2, replace_random_words(text_a, 1, 1)),
        (2, text_b),
        (3, replace_random_words(text_b, 1, 1)),
        (None, text_a),
    ]
    docs = make_documents(spark, [*records, *[(4, "twice")] * 2])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated.select("doc_id", "root")) == [
        (doc_id, "mine") for doc_id in (1, 4, 4, None)
    ]


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(make_documents(spark, [])).count() == 0


def test_minhash_collisions_are_binomial_as_threshold_assumes():
    similarity = SimilaritySettings(shingle_words=1)
    counts = []
    for pair in range(3000):
        words = [b"%d-%d" % (pair, n) for n in range(100)]
        a, b = (
            similarity.shingles(b" ".join(part)) for part in (words[:90], words[10:])
        )
        counts.append(np.sum(similarity.signature(a) == similarity.signature(b)))
    assert np.mean(counts) == pytest.approx(96 * 0.8, abs=0.3)
    assert np.var(counts) == pytest.approx(96 * 0.8 * 0.2, rel=0.1)
    assert min(counts) >= similarity.min_matches


def test_large_star_shaped_group_is_linked_with_linear_work(spark):
    payload_count = spark.sparkContext.accumulator(0)

    def match_hub(payloads):
        payload_count.add(len(payloads))
        is_hub = np.array([payload == b"7" for payload in payloads])
        return is_hub[:, None] | is_hub

    ids = spark.range(5000)
    centrality = (F.col("id") == 7).cast("long")
    members = ids.withColumns(
        {"group": F.lit(0), "weight": F.lit(1), "centrality": centrality}
    )
    payloads = ids.withColumn("payload", F.col("id").cast("string").cast("binary"))
    links = link_within_groups(members, payloads, match_hub, block_weight=100)
    assert rows(links.groupBy("root").agg(F.count_distinct("id"))) == [(7, 5000)]
    assert payload_count.value == 5000 + 49


def test_comparisons_scale_linearly_with_templated_pages(spark):
    comparison_count = spark.sparkContext.accumulator(0)
    template = make_text(160, "template")

    class CountingSettings(SimilaritySettings):
        def alike(self, texts):
            comparison_count.add(len(texts) ** 2)
            return SimilaritySettings.alike(self, texts)

        def colliding(self, signatures):
            comparison_count.add(len(signatures) ** 2)
            return SimilaritySettings.colliding(self, signatures)

    def count_comparisons(n_pages: int) -> int:
        records = [(n, f"{template} {make_text(40, n)}") for n in range(n_pages)]
        records += [
            (-1 - n, replace_random_words(records[n][1], 2, n))
            for n in range(0, n_pages, 10)
        ]
        initial_count = comparison_count.value
        similarity = CountingSettings(shingle_words=3, percent=85)
        duplicates = mark_near_duplicates(
            make_documents(spark, records), similarity
        ).filter("NOT kept")
        expected = [(n, -1 - n) for n in range(0, n_pages, 10)]
        assert rows(duplicates.select("doc_id", "component_id")) == expected
        return comparison_count.value - initial_count

    small_count = count_comparisons(2000)
    large_count = count_comparisons(4000)
    assert large_count <= 2.5 * small_count


def test_shared_footer_does_not_trigger_prefix_filter(spark):
    shingle_calls = spark.sparkContext.accumulator(0)
    footer = make_text(25, "footer")

    class CountingSettings(SimilaritySettings):
        def shingles(self, text):
            shingle_calls.add(1)
            return SimilaritySettings.shingles(self, text)

    records = [(n, f"{make_text(150, n)} {footer}") for n in range(300)]
    records += [(1000 + n, f"{text} {n}") for n, text in records]
    records += [(2000 + n, f"{make_text(150, 'crowd')} {n}") for n in range(50)]
    marked = mark_near_duplicates(make_documents(spark, records), CountingSettings())
    assert marked.filter("kept").count() == 300 + 1
    # Every page is shingled for MinHash and for verification. Only the 50-page cluster is
    # shingled again for the prefix filter.
    assert shingle_calls.value < 2.5 * len(records)


def test_prefix_filter_groups_every_similar_pair(as_if_large):
    rng = random.Random(4)
    shingle_sets = [
        {
            *rng.sample(range(60), rng.randint(50, 60)),
            *rng.sample(range(99, 9999), n % 30),
        }
        for n in range(300)
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    similar_pairs = [
        (a, b) for (a, x), (b, y) in pairs if 100 * len(x & y) >= 80 * len(x | y)
    ]
    records = [(n, list(shingles)) for n, shingles in enumerate(shingle_sets)]
    shingles_df = create_small_df(
        as_if_large, records, "id bigint, shingles array<bigint>"
    )
    groups = dict(
        rows(
            group_by_prefixes(shingles_df, 80).groupBy("id").agg(F.collect_set("group"))
        )
    )
    assert len(similar_pairs) > 50 and all(
        set(groups[a]) & set(groups[b]) for a, b in similar_pairs
    )
    # A set with 20 unique shingles can't reach the similarity threshold with any other set.
    assert max(n % 30 for n in groups) < 20


def test_connected_components_on_paths_hubs_and_random_edges(spark):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(999, n) for n in range(100, 400)]
        + [(-5, -5)]
    )
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(create_small_df(spark, edges, "a bigint, b bigint"))
    assert rows(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
