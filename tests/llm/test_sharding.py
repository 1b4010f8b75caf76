"""Placement in shards against a plain best-fit-decreasing, on texts made up for the tests."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest

from logweave.llm.sharding import best_fit, place_documents

SCHEMA = "doc_id long, text string, size string, shard int"


def _plain_best_fit(sizes: list[int], capacity: int) -> list[int]:
    """The room of all shards, each group going into the tightest that holds it."""
    rooms: list[int] = []
    for size in sorted(sizes, reverse=True):
        fitting = [k for k, room in enumerate(rooms) if room >= size]
        if fitting:
            rooms[min(fitting, key=lambda k: rooms[k])] -= size
        else:
            rooms.append(max(capacity, size) - size)
    return sorted(rooms)


@pytest.mark.parametrize("seed", range(20))
def test_runs_of_equal_sizes_are_placed_like_single_groups(seed):
    draw = random.Random(seed)
    counts = {draw.randint(1, 60): draw.randint(1, 9) for _ in range(draw.randint(1, 40))}
    sizes, capacity = sorted(counts.items(), reverse=True), draw.randint(30, 150)
    runs, shards = best_fit(sizes, capacity)
    each = [size for size, count in sizes for _ in range(count)]
    used = defaultdict(int)
    for (first, shard), (end, _) in zip(runs, [*runs[1:], (len(each), None)]):
        used[shard] += sum(each[first:end])
    assert sorted(max(capacity, used[k]) - used[k] for k in range(shards)) == _plain_best_fit(each, capacity)


def _placed(spark, texts: list[str | None], **how) -> dict[int, list[tuple]]:
    docs = spark.createDataFrame([(k, text, "mine", 7) for k, text in enumerate(texts)], SCHEMA).repartition(4)
    shards = defaultdict(list)
    for row in place_documents(docs, **how).collect():
        text = (texts[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
        shards[row["shard"]].append((row["slot"], row["size"], text))
    for rows in shards.values():
        assert sorted(slot for slot, *_ in rows) == list(range(len(rows)))
    homes = defaultdict(set)
    for shard, rows in shards.items():
        for _, _, text in rows:
            homes[text].add(shard)
    assert all(len(found) == 1 for found in homes.values())
    assert sum(map(len, shards.values())) == len(texts)
    return shards


def test_shards_of_near_equal_size_with_copies_together(spark):
    draw = random.Random(2)
    texts = ["é" * draw.randint(0, 300) + str(k % 700) for k in range(1500)] + [None, "", "", "same " * 40] * 3
    sizes = [sum(size for _, size, _ in rows) for rows in _placed(spark, texts, shards=8).values()]
    assert len(sizes) == 8 and max(sizes) <= 1.02 * min(sizes)


def test_a_group_above_the_average_has_a_shard_of_its_own(spark):
    texts = ["copied text"] * 1200 + [f"text {k}" for k in range(1200)]
    shards = _placed(spark, texts, shards=5)
    assert [len(rows) for rows in shards.values() if rows[0][2] == b"copied text"] == [1200]
    assert len(shards) == 5


def test_fixed_capacity_and_empty_tables(spark):
    shards = _placed(spark, ["a" * 84] * 1 + ["b" * 34, "c" * 34, "d" * 184], capacity=100)
    assert sorted(sum(size for _, size, _ in rows) for rows in shards.values()) == [100, 100, 200]
    assert _placed(spark, [], shards=3) == {}
    with pytest.raises(ValueError):
        place_documents(spark.createDataFrame([], SCHEMA))
