"""Exact copies, repeated passages and near copies, each against a brute-force version."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tallybook.llm import exact_dedup, simhash
from tallybook.llm.components import connected_components, contract_to_stars
from tallybook.llm.substring_dedup import remove_repeated_passages
from tallybook.llm.vantage_tree import EMPTY_POINTS, VantageTree
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    documents,
    id_order,
    make_edge_case_documents,
    generate_random_text,
    load_sample_documents,
)
from tests.tables import create_dataframe
from tests.test_query_plans import explain


class TestExactCopies:
    def brute_force(self, rows):
        groups = defaultdict(list)
        for doc_id, text in rows:
            groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
                (doc_id, text or "")
            )
        for content, members in groups.items():
            members.sort(key=lambda member: (-len(member[1]), id_order(member[0])))
            digest = hashlib.sha256(content.encode()).hexdigest()
            for rank, (doc_id, _) in enumerate(members):
                yield doc_id, members[0][0], len(members), rank == 0, digest

    def check(self, spark, rows, block_bytes):
        result_df = exact_dedup.find_exact_duplicates(
            documents(spark, rows), block_bytes
        )
        assert_rows_equal(result_df.drop("text_hash"), self.brute_force(rows))

    def test_handles_edge_case_rows(self, spark):
        long_text = generate_random_text(909, 70_000)
        variants = [(1, long_text.replace(" ", "\n")), (2, long_text[:-1] + "x")]
        variants += [(3, "éé"), (4, "é é")]
        self.check(spark, [*make_edge_case_documents(), *variants], block_bytes=16_384)

    def test_handles_shared_blocks_and_many_duplicates(self, spark, as_if_huge):
        rng = random.Random(0)
        rows = [
            (n, "".join(rng.choices("aaaé ", k=rng.randrange(12)))) for n in range(900)
        ]
        self.check(
            spark, rows + [(n % 300, "aé aé aé") for n in range(600)], block_bytes=3
        )

    def test_duplicates_are_labelled_without_skew_or_python_udfs(
        self, spark, monkeypatch
    ):
        staged_dfs, original_stage = [], exact_dedup.stage
        monkeypatch.setattr(
            exact_dedup, "stage", lambda df: staged_dfs.append(df) or original_stage(df)
        )
        exact_dedup.find_exact_duplicates(
            documents(spark, [(n, "the same") for n in range(4000)]), 4
        )
        for staged_df in staged_dfs:
            assert not re.search("Python|Pandas|InArrow", explain(staged_df))
            partition_counts_df = staged_df.groupBy(F.spark_partition_id()).agg(
                F.count("name").alias("rows")
            )
            assert (
                partition_counts_df.agg(F.max("rows") / F.sum("rows")).first()[0] < 0.25
            )


class TestRepeatedPassages:
    def brute_force(self, rows, window):
        tokenized_rows = [
            (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
        ]
        first_doc_by_ngram = {}
        for doc_id, words in sorted(tokenized_rows, key=lambda row: id_order(row[0])):
            removed_positions = set()
            for start in range(0 if doc_id is None else len(words) - window + 1):
                if (
                    first_doc_by_ngram.setdefault(words[start : start + window], doc_id)
                    < doc_id
                ):
                    removed_positions.update(range(start, start + window))
            next_positions = {i + 1 for i in removed_positions}
            starts = sorted(removed_positions - next_positions)
            ends = sorted(next_positions - removed_positions)
            deduplicated_text = b" ".join(
                word for i, word in enumerate(words) if i not in removed_positions
            )
            yield doc_id, len(words), len(removed_positions), list(
                zip(starts, ends)
            ), deduplicated_text.decode()

    def check(self, spark, rows, window):
        result_df = remove_repeated_passages(documents(spark, rows), window).drop(
            "text_hash"
        )
        expected = list(self.brute_force(rows, window))
        assert any(
            0 < removed_count < word_count
            for _, word_count, removed_count, *_ in expected
        )
        assert_rows_equal(result_df, expected)

    def test_matches_brute_force_on_sample_corpus(self, spark, sample_dir):
        self.check(spark, load_sample_documents(sample_dir), 50)

    @pytest.mark.parametrize("window", [1, 6])
    def test_handles_overlapping_adjacent_and_repeated_passages(self, spark, window):
        self.check(
            spark,
            [
                (n // 2, generate_random_text(n, n % 70, vocabulary=4))
                for n in range(200)
            ],
            window,
        )

    def test_handles_skewed_doc_ids(self, spark, as_if_huge):
        self.check(spark, [(1, "a b c"), *[(2, "a b c d"), (None, "a b c")] * 200], 3)

    def test_handles_edge_case_rows_and_passages_at_length_threshold(self, spark):
        source_words = generate_random_text(909, 70_000).split()
        overlapping_rows = [
            (1000 + n, f"own {' '.join(source_words[-n:])}\twords")
            for n in (49, 50, 51)
        ]
        self.check(
            spark,
            [
                *make_edge_case_documents(),
                *overlapping_rows,
                (1, "echo " * 200),
                (950, generate_random_text(905, 60)),
            ],
            50,
        )


class TestNearCopies:
    def fingerprint(self, text) -> int:
        words = (text or "").encode().lower().split()
        shingles = [
            b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
        ]
        hashes = np.array(
            [xxhash.xxh64(s, seed=42).intdigest() for s in shingles], np.uint64
        )
        return sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )

    def groups(self, points: np.ndarray, max_distance: int) -> np.ndarray:
        """Label each point with the lowest index in its connected component."""
        adjacency = np.bitwise_count(points[:, None] ^ points) <= max_distance
        labels = np.arange(len(points))
        while (
            labels
            != (new_labels := np.where(adjacency, labels, len(points)).min(axis=1))
        ).any():
            labels = new_labels
        return labels

    @pytest.fixture
    def points(self):
        """Return random fingerprints, chains of fingerprints a few bits apart and a dense cluster."""
        rng = random.Random(0)
        fingerprints = [rng.getrandbits(64) for _ in range(700)]
        for cluster_centre in [None] * 900 + [2**64 - 1] * 400:
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 6))
            )
            fingerprints.append(
                (cluster_centre or rng.choice(fingerprints[-50:])) ^ flip_mask
            )
        return np.unique(np.array(fingerprints, np.uint64))

    @pytest.mark.parametrize("reach", [0, 4, 9])
    def test_vantage_tree_finds_all_pairs_within_distance(self, points, reach):
        actual = np.hstack(
            list(VantageTree(points, 8).neighbours(points, EMPTY_POINTS, reach))
        )
        expected = points[
            np.argwhere(np.bitwise_count(points[:, None] ^ points) <= reach)
        ]
        assert set(map(frozenset, actual.T.tolist())) == set(
            map(frozenset, expected.tolist())
        )

    def test_vantage_tree_prunes_most_leaves(self, points):
        leaf_assignments = list(VantageTree(points, 4).route(points, EMPTY_POINTS, 4))
        assert sum(len(probes) for *_, probes in leaf_assignments) < 0.2 * len(
            leaf_assignments
        ) * len(points)

    @pytest.mark.parametrize(
        "layout", [simhash.Layout(100), simhash.Layout(30, band_bits=3)]
    )
    def test_sharded_search_matches_all_pairs_components(
        self, spark, as_if_huge, points, layout
    ):
        signed_points = points.view(np.int64).tolist()
        edges_df = simhash.find_near_duplicate_edges(
            create_dataframe(spark, "fingerprint bigint", list(zip(signed_points))),
            4,
            layout,
        )
        component_by_node = dict(connected_components(edges_df).collect())
        actual = [component_by_node.get(point, point) for point in signed_points]
        expected = self.groups(points, 4)
        assert len(set(actual)) == len(set(expected)) == len(set(zip(actual, expected)))

    @pytest.mark.parametrize(
        "reach, band_bits", [(0, 16), (4, 0), (4, 5), (4, 12), (7, 8)]
    )
    def test_finds_all_pairs_for_any_band_width(self, points, reach, band_bits):
        router = simhash._ShardRouter(points[::4], 8, reach, band_bits)
        batch = pa.record_batch({"fingerprint": points.view(np.int64)})
        routed_table = pa.Table.from_batches(
            simhash._route_fingerprints([batch], router)
        )
        sorted_table = routed_table.sort_by(
            [("shard", "ascending"), ("visiting", "ascending")]
        )
        actual = np.hstack(
            list(simhash._find_near_pairs(sorted_table.to_batches(), reach))
        )
        expected = points[
            np.argwhere(np.bitwise_count(points[:, None] ^ points) <= reach)
        ]
        assert set(map(frozenset, actual.T.tolist())) == set(
            map(frozenset, expected.tolist())
        )

    def test_splits_skewed_band_across_shards(self):
        points = np.random.default_rng(0).integers(2**64, size=30_000, dtype=np.uint64)
        points[:10_000] <<= 12
        assignments = simhash._ShardRouter(points[::8], 64, 4, 12).route(points)
        assert (
            max(
                len(assignment.points)
                for assignment in assignments
                if not assignment.visiting
            )
            < 2 * 8 * 64
        )

    def test_band_width_grows_with_corpus_size(self):
        widths = [
            simhash.Layout().fitted(10**power, 4).band_bits for power in range(5, 11)
        ]
        assert widths == [0, 4, 8, 11, 12, 12]
        assert simhash.Layout().fitted(10**10, 20).band_bits == 0
        with pytest.raises(ValueError, match="band_bits"):
            simhash.Layout(band_bits=13).fitted(1000, 4)

    def test_incrementally_reduces_pairs_to_spanning_forests(self, points, monkeypatch):
        monkeypatch.setattr(simhash, "_HELD_PAIRS", 500)
        pairs = list(VantageTree(points, 8).neighbours(points, EMPTY_POINTS, 4))
        edges = np.hstack(
            [
                [batch["a"], batch["b"]]
                for batch in simhash._reduce_to_spanning_forests(pairs)
            ]
        )
        assert edges.shape[1] < 2 * len(points)
        assert (
            contract_to_stars(edges.view(np.uint64))
            == contract_to_stars(np.hstack(pairs))
        ).all()

    def test_long_chain_forms_one_component(self, spark):
        components_df = connected_components(
            spark.range(300).selectExpr("id AS a", "id + 1 AS b")
        )
        assert_rows_equal(
            components_df.agg(F.count("node"), F.count_distinct("component")),
            [(301, 1)],
        )

    def test_finds_components_with_edges_across_partitions(self, spark):
        chain_edges_df = spark.range(-300, 300).selectExpr("id AS a", "id + 3 AS b")
        star_edges_df = spark.range(1001, 3000).selectExpr("1000L AS a", "id AS b")
        components_df = connected_components(
            chain_edges_df.union(star_edges_df).repartition(8)
        )
        summary_df = (
            components_df.groupBy("component")
            .agg(F.min("node"), F.count("node"))
            .drop("component")
        )
        assert_rows_equal(
            summary_df, [(-300, 201), (-299, 201), (-298, 201), (1000, 2000)]
        )

    def test_matches_brute_force_on_sample_corpus_with_edge_cases(
        self, spark, sample_dir
    ):
        rows = sorted(
            [*load_sample_documents(sample_dir), *make_edge_case_documents()],
            key=lambda row: id_order(row[0]),
        )
        fingerprints = np.array([self.fingerprint(text) for _, text in rows], np.uint64)
        expected = [
            (
                rows[index][0],
                fingerprints.view(np.int64)[index],
                rows[canonical_index][0],
                index == canonical_index,
            )
            for index, canonical_index in enumerate(self.groups(fingerprints, 4))
        ]
        result_df = simhash.find_near_duplicates(
            documents(spark, rows), layout=simhash.Layout(200)
        )
        assert_rows_equal(result_df.drop("text_hash"), expected)
