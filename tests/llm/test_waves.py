"""Tests that running large steps in waves (sequential batches) preserves results and removes intermediate files."""

import random
from pathlib import Path

import numpy as np
from pyspark.sql.functions import col

from termloom.llm import bloom, hash_arrays, hidden_passages, seeds
from termloom.llm.corpus import keyed_texts
from termloom.llm.hash_arrays import ShardedHashTable
from termloom.llm.language_model import score_texts, train_language_model
from termloom.llm.lookups import LookupResults, run_lookups, build_lookup_requests
from termloom.llm.matching import MatchConfig
from termloom.llm.passages import find_repeated_passages
from termloom.llm.waves import iter_waves
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import make_documents_df


def generate_texts(n_texts: int, n_words: int) -> list[str]:
    rng = random.Random(31)
    return [
        " ".join(f"w{rng.randrange(300)}" for _ in range(n_words))
        for _ in range(n_texts)
    ]


def test_iter_waves_deletes_previous_wave_and_keeps_unrelated_files(spark):
    unrelated_file = Path(spark.conf.get("spark.checkpoint.dir"), "neighbour")
    unrelated_file.touch()
    files = []
    for wave, wave_df in enumerate(
        iter_waves(spark, [spark.range(5), spark.range(5, 9)], col("id"), 3)
    ):
        assert not any(file.exists() for file in files)
        assert collect_sorted_rows(wave_df) == [(n,) for n in range(wave, 9, 3)]
        files += [Path(uri.removeprefix("file://")) for uri in wave_df.inputFiles()]
        assert files[-1].exists()
    assert unrelated_file.exists() and not any(file.exists() for file in files)


def test_seed_waves_match_single_pass_and_remove_intermediate_files(spark, monkeypatch):
    texts = generate_texts(20, 80)
    docs_df = keyed_texts(make_documents_df(spark, texts + texts[:5]))
    columns = ["id", "size", "words", "states", "may_copy"]
    expected = collect_sorted_rows(
        seeds.find_repeated_regions(docs_df, MatchConfig()), *columns
    )

    n_tasks = 4 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(seeds, "SHARD_SEEDS", 2000 // n_tasks)
    monkeypatch.setattr(seeds, "BLOCK_BYTES", 9000 // n_tasks)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("*.parquet"))
    regions_df = seeds.find_repeated_regions(docs_df, MatchConfig())
    assert collect_sorted_rows(regions_df, *columns) == expected and len(expected) == 10
    assert {
        file.as_uri() for file in set(checkpoint_dir.rglob("*.parquet")) - files_before
    } == set(regions_df.inputFiles())


def test_multi_range_lookup_results_use_one_byte_per_small_count(spark, tmp_path):
    keys = np.unique(np.random.default_rng(32).integers(0, 2**64, 5000, np.uint64))
    table = ShardedHashTable(f"file:{tmp_path}", 300, 1)
    counts = (keys % 199).astype(np.uint8)
    for shard in range(table.n_shards):
        is_stored = (keys % 300 == shard) & (counts > 0)
        table.write_shard(shard, keys[is_stored], [counts[is_stored]])
    results = run_lookups(
        spark.createDataFrame(build_lookup_requests(7, 0, table, np.tile(keys, 2))),
        [table],
        3,
    ).toArrow()
    assert LookupResults(results, 0, table).find(np.tile(keys, 2)).tolist() == [
        counts.tolist() * 2
    ]
    assert sum(map(len, results.columns[-1].to_pylist())) == len(keys)


def test_training_and_scoring_in_waves_match_single_pass_and_remove_lookup_files(
    spark, monkeypatch
):
    docs_df = make_documents_df(spark, generate_texts(50, 40))
    expected = collect_sorted_rows(
        score_texts(docs_df, train_language_model(docs_df, 2, check_bits=64))
    )
    shard_bytes = 9000 // (4 * spark.sparkContext.defaultParallelism)
    model = train_language_model(docs_df, 2, shard_bytes=shard_bytes, check_bits=64)

    monkeypatch.setattr(hash_arrays, "MAX_OPEN_MAPS", 2)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("*.parquet"))
    scores_df = score_texts(docs_df, model)
    assert collect_sorted_rows(scores_df) == expected
    assert {
        file.as_uri() for file in set(checkpoint_dir.rglob("*.parquet")) - files_before
    } == set(scores_df.inputFiles())


def test_probes_split_across_bloom_filters_find_hidden_duplicate_without_saturation(
    spark, monkeypatch
):
    (text,) = generate_texts(1, 100)
    words = text.split()
    fragments = [" ".join(words[start : start + 8]) for start in range(0, 100, 4)]
    original_adding = bloom.BloomFilter.adding
    fill_ratios = []

    def record_fill_ratio(self, keys):
        updated_filter = original_adding(self, keys)
        fill_ratios.append(np.bitwise_count(updated_filter.cells).mean() / 64)
        return updated_filter

    monkeypatch.setattr(bloom.BloomFilter, "adding", record_fill_ratio)
    monkeypatch.setattr(bloom, "FILTER_BYTES", 64)
    monkeypatch.setattr(hidden_passages, "PROBES_PER_FILTER", 300)
    deduplicated_rows = collect_sorted_rows(
        find_repeated_passages(make_documents_df(spark, [*fragments, text, text])),
        "doc_id",
        "text",
    )
    assert [remaining_text for _, remaining_text in deduplicated_rows] == [
        *fragments,
        text,
        "",
    ]
    assert len(fill_ratios) > 2 and max(fill_ratios) < 0.15
