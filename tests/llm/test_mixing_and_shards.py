"""Source mixing and sharding: their laws, and odd rows."""

import random
from collections import Counter, defaultdict

from shelfshare.llm import mixing, sharding
from tests.llm.rows import odd_documents


def fair_targets(sizes, weights, share):
    """Divide by weight, cap, and share the excess again until no target is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = {}, share * sum(sizes.values()), set(names)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit >= 2 * sizes[s]}
        if not full:
            return target | {s: weight[s] * unit for s in open_}
        for s in full:
            target[s] = 2 * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_targets_and_words_taken(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_BUCKET", 50)
    draw = random.Random(3)
    rows = [(i, "w " * draw.randint(1, 40), draw.choice(["b", "a", None, "c", "big", "big", "big", "tiny"][:7 + (i < 3)]))
            for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs).collect()
    source = {i: s for i, _, s in rows}
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken in (0, r.size, 2 * r.size)
    wanted = fair_targets(sizes, (3, 1, 2), 1.5)
    for s in sizes:
        assert abs(target[s] - wanted[s]) < 1e-6 * wanted[s]
        assert abs(taken[s] - target[s]) <= 80
    again = mixing.mix(docs.repartition(7)).collect()
    assert {(r.doc_id, r.taken) for r in found} == {(r.doc_id, r.taken) for r in again}


def test_mix_of_odd_rows(spark):
    docs = odd_documents(spark)
    found = mixing.mix(docs).collect()
    assert len(found) == docs.count()
    assert all(0 <= r.taken <= 2 * r.size for r in found)
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(docs).where("text is null or trim(text) = ''").count() == 0
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mixed_documents_have_the_words_that_the_mix_takes(spark):
    draw = random.Random(8)
    rows = [(draw.choice([None, *range(60)]), "w " * draw.randint(0, 9) + draw.choice("ab"), draw.choice("xyz"))
            for _ in range(400)]
    docs = spark.createDataFrame(rows + rows[:100], "doc_id long, text string, source string")
    taken = Counter()
    for r in mixing.mix(docs).collect():
        taken[r.doc_id] += r.taken
    given = Counter()
    for r in mixing.mixed_documents(docs).collect():
        given[r.doc_id] += len(r.text.split())
    assert given == +taken


def check_places(found):
    places = defaultdict(list)
    for r in found:
        places[r.shard].append(r.place)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_shards_are_even_and_rebalancing_moves_little(spark, scratch):
    docs = spark.range(20_000).selectExpr("id doc_id", "repeat('x', cast(id % 97 as int)) text")
    first = sharding.assign_shards(docs, 8, f"{scratch}/map").collect()
    check_places(first)
    loads = Counter()
    for r in first:
        loads[r.shard] += r.size
    assert len(loads) == 8 and max(loads.values()) - min(loads.values()) < 0.001 * sum(loads.values())
    grown = sharding.assign_shards(docs, 9, f"{scratch}/map", version=2, previous=1).collect()
    check_places(grown)
    before = {r.doc_id: r.shard for r in first}
    moved = sum(r.size for r in grown if r.shard != before[r.doc_id])
    assert moved < 0.12 * sum(loads.values())  # a ninth has to move
    assert sharding.read_map(spark, f"{scratch}/map", 1).count() == sharding.N_SLOTS


def test_shards_of_odd_rows(spark, scratch):
    docs = odd_documents(spark)
    found = sharding.assign_shards(docs, 3, f"{scratch}/map").collect()
    assert len(found) == docs.count()
    check_places(found)
    assert Counter(r["size"] for r in found) == Counter(len((r.text or "").encode()) + 16 for r in docs.collect())
    assert sharding.assign_shards(docs.limit(0), 3, f"{scratch}/empty").count() == 0


def test_written_shards_keep_every_document(spark, scratch):
    # half of the documents have no identifier or the same one
    docs = spark.range(12_000).selectExpr(
        "case when id % 4 = 0 then null when id % 4 = 1 then 7 else id end doc_id",
        "concat(id, repeat('x', cast(id % 50 as int))) text", "id shard")
    assigned = sharding.assign_shards(docs, 6, f"{scratch}/map").groupBy("shard").sum("size").collect()
    sizes = [r[1] for r in assigned]
    assert len(sizes) == 6 and max(sizes) < 1.01 * min(sizes)
    sharding.write_shards(docs, f"{scratch}/map", 1, f"{scratch}/shards")
    written = spark.read.parquet(f"{scratch}/shards")
    assert sorted(r.shard for r in written.collect()) == list(range(12_000))
    stored = written.groupBy("shard_").agg({"text": "count"}).collect()
    assert len(stored) == 6

    sharding.write_shards(odd_documents(spark), f"{scratch}/map", 1, f"{scratch}/odd")
    assert spark.read.parquet(f"{scratch}/odd").count() == odd_documents(spark).count()
