import gc
import weakref
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkContext
from tokenizers import Tokenizer

from lendlens.llm import packing, retrieval
from lendlens.llm.corpus import deduplicate_texts_by_id
from lendlens.llm.kernels.bm25 import SCORE_UNIT, ShardIndex, build_term_bags
from lendlens.llm.kernels.tokenizer import Encoder, load_encoder, tokenizer_path
from lendlens.llm.packing import _compute_term_statistics, pack_documents
from lendlens.llm.queries import packed_segments
from tests.llm import brute_force
from tests.llm.made_up import replace_words, generate_text


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    path = tokenizer_path(request.param)
    return Encoder(path), Tokenizer.from_file(path)


def assert_contiguous(pieces, window):
    in_order = pieces.sort_values(["sequence_id", "offset"])
    ends = in_order.groupby("sequence_id")["length"].cumsum()
    assert (ends - in_order["length"] == in_order["offset"]).all()
    assert ends.max() <= window and in_order["length"].min() > 0


# Made-up fragments on which normalising, splitting and special tokens tend to go wrong.
EDGE_CASE_STRINGS = [*" \t\n\r\x0b\x1c\0\xa0́ΣİÉéßA7.,!'", "the", "'s", "'LL"]
EDGE_CASE_STRINGS += ["<|endoftext|>", "<|EndOfText|>"]
edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=3), max_size=20
).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(edge_case_texts, min_size=1, max_size=4))
def test_the_encoder_equals_the_plain_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in encoder.encode([text.encode() for text in texts])
    ] == expected


def test_the_query_places_every_id_once(spark, tiny_dir, tiny_texts, ids_of):
    pieces = packed_segments(spark, tiny_dir).toPandas()
    assert_contiguous(pieces, 2048)
    assert set(pieces.doc_id) == set(tiny_texts)
    assert pieces["length"].sum() > 0.98 * 2048 * pieces.sequence_id.nunique()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array(ids_of(tiny_texts[doc_id]), "<u4")
        start = 0
        for piece in own.itertuples():
            expected = start, len(ids), zlib.crc32(ids[start : start + piece.length])
            assert (piece.start, piece.doc_tokens, piece.ids_crc32) == expected
            start += piece.length
        assert start == len(ids)


def test_odd_rows_survive_a_round_trip_through_many_lanes(documents, ids_of):
    texts = {i: generate_text(i, i % 5) for i in range(60)} | {
        70: None,
        71: " ",
        72: generate_text(30_000, "long"),
    }
    docs = documents([*texts.items(), (9, texts[9]), (None, "no id")])
    pieces = pack_documents(
        docs, tokenizer_path(), 64, shard_bytes=900, lane_bytes=9000
    ).toPandas()
    assert_contiguous(pieces, 64)
    joined = pieces.sort_values("start").groupby("doc_id").token_ids.agg(b"".join)
    assert {i: np.frombuffer(ids, "<u4").tolist() for i, ids in joined.items()} == {
        i: ids_of(text) for i, text in texts.items()
    }


def test_no_documents(documents):
    assert pack_documents(documents([]), tokenizer_path()).collect() == []


def test_documents_on_one_topic_end_up_side_by_side(documents):
    texts = {
        i: replace_words(generate_text(40, ("topic", i % 10)), 20, i)
        for i in range(200)
    }
    pieces = pack_documents(documents(texts), tokenizer_path(), 512).toPandas()
    topics = pieces.sort_values(["sequence_id", "offset"]).doc_id.drop_duplicates() % 10
    assert (topics.diff() == 0).mean() > 0.8


def test_the_index_scores_by_bm25_with_statistics_of_the_whole_corpus(documents):
    texts = ["red fox", "red red hen", "fox", "a blue hen", "red sky", "red sea"]
    statistics, _ = _compute_term_statistics(
        deduplicate_texts_by_id(documents(list(enumerate(texts))))
    )
    terms, counts = zip(*build_term_bags([text.encode() for text in texts[:4]]))
    index = ShardIndex(terms[1:], counts[1:], statistics)

    def weight(holders, count, n_words):
        rarity = np.log(1 + (6 - holders + 0.5) / (holders + 0.5))
        return rarity * count * 2.2 / (count + 1.2 * (0.25 + 0.75 * n_words * 6 / 13))

    scores = next(index.scores(terms[:1])) * SCORE_UNIT
    ranking = np.argsort(-scores)
    assert (ranking + 1).tolist() == [2, 1, 3]
    assert scores[ranking] == pytest.approx([weight(2, 1, 1), weight(4, 2, 3), 0])


def test_a_seed_takes_its_best_unused_neighbours_from_all_shards(documents):
    texts = {
        i: replace_words(generate_text(12, ("topic", i % 7)), 6, i % 120)
        for i in range(150)
    }
    docs = documents(texts).repartition(3)
    pieces = pack_documents(docs, tokenizer_path(), 4096, shard_bytes=900).toPandas()
    first, *rest = (
        pieces.query("start == 0").sort_values(["sequence_id", "offset"]).itertuples()
    )
    score = brute_force.bm25(texts)
    unused = set(texts) - {first.doc_id}
    for piece in rest:
        best = min(unused, key=lambda i: (-round(score(piece.seed_id, i), 6), i))
        assert (piece.doc_id, piece.bm25) == (
            best,
            pytest.approx(score(piece.seed_id, best)),
        )
        unused.remove(best)
    assert not unused


def test_lanes_that_want_the_same_documents_place_each_once(documents, ids_of):
    texts = dict.fromkeys(range(400), "red fox")
    pieces = pack_documents(
        documents(texts), tokenizer_path(), 100, lane_bytes=1500
    ).toPandas()
    assert_contiguous(pieces, 100)
    n_ids = len(ids_of("red fox"))
    assert pieces.groupby("doc_id")["length"].sum().to_dict() == dict.fromkeys(
        texts, n_ids
    )
    assert (pieces.groupby("sequence_id")["length"].sum().iloc[:-1] == 100).all()


def test_long_seeds_go_out_in_bounded_requests_and_find_the_same(
    documents, monkeypatch
):
    texts = {
        i: " ".join(f"w{(7 * i + n) % 300}" for n in range(100)) for i in range(60)
    }
    broadcast, sent = SparkContext.broadcast, []

    def measuring(context, value):
        if isinstance(value, tuple):
            sent.append(sum(len(terms) for _, terms, _ in value[0]))
        return broadcast(context, value)

    def pack(**settings):
        pieces = pack_documents(
            documents(texts), tokenizer_path(), lane_bytes=1000, **settings
        )
        return pieces.orderBy("doc_id", "start").collect()

    at_once = pack()
    monkeypatch.setattr(SparkContext, "broadcast", measuring)
    assert pack(shard_bytes=1000) == at_once
    assert sum(sent) > 10_000 and max(sent) <= 4000


def test_few_places_wait_as_tuples_and_no_hits_outlive_their_pass(
    documents, monkeypatch
):
    convert = packing.record_batch
    search = retrieval.CorpusIndex.search
    converted, answers, still_held = [], [], []

    def counting(rows, schema):
        converted.append(len(rows))
        return convert(rows, schema)

    def watching(index, depths):
        still_held.append(sum(answer() is not None for answer in answers))
        hits = search(index, depths)
        answers.extend(map(weakref.ref, hits.values()))
        return hits

    monkeypatch.setattr(packing, "record_batch", counting)
    monkeypatch.setattr(retrieval.CorpusIndex, "search", watching)
    docs = documents(dict.fromkeys(range(3000), ""))
    pieces = pack_documents(docs, tokenizer_path()).toPandas()
    assert_contiguous(pieces, 2048)
    assert sorted(pieces.doc_id) == list(range(3000))
    assert sum(converted) == 3000 and max(converted) <= 2048
    assert len(still_held) > 1 and not any(still_held)


def test_a_search_task_frees_the_encoder_and_answers_in_small_batches(documents):
    texts = {
        i: " ".join(f"w{(7 * i + n) % 2100}" for n in range(40 + i % 9))
        for i in range(300)
    }
    statistics, _ = _compute_term_statistics(deduplicate_texts_by_id(documents(texts)))
    terms, counts = zip(*build_term_bags([text.encode() for text in texts.values()]))
    bags = {"terms": terms, "counts": counts, "term_bytes": list(map(len, terms))}
    batch = pa.record_batch(dict.fromkeys(retrieval.HIT_COLUMNS, list(texts)) | bags)
    request = [(i, terms[i], 3) for i in texts], retrieval._UnusedAddresses(
        [len(texts)]
    )
    shared = SimpleNamespace(value=request), SimpleNamespace(value=statistics)
    encoder = weakref.ref(load_encoder(tokenizer_path()))
    answers = list(
        retrieval._search_partition(iter([batch]), *shared, shard_bytes=40_000)
    )
    assert encoder() is None and max(map(len, answers)) <= 128
    score = brute_force.bm25(texts)
    rows = pa.Table.from_batches(answers).to_pylist()
    assert [row["seed"] for row in rows] == list(texts)
    for row in rows[::7]:
        best = sorted(texts, key=lambda i: (-round(score(row["seed"], i), 6), i))[:3]
        assert retrieval._decode_hits(row["hits"])[:, 1].tolist() == best


def test_what_a_request_leaves_behind_is_freed_before_the_next(
    spark, documents, monkeypatch
):
    answer = retrieval.CorpusIndex._answer
    cycles = []
    objects = []
    still_held = []
    lang = spark.sparkContext._jvm.java.lang

    class Cycle:
        def __init__(self):
            self.itself = self

    def littering(index, depths):
        still_held.extend(cycle() is not None for cycle in cycles)
        still_held.extend(not reference.refersTo(None) for reference in objects)
        hits, left = answer(index, depths), lang.Object()
        cycles.append(weakref.ref(Cycle()))
        objects.append(lang.ref.WeakReference(left))
        spark.sparkContext._gateway._gateway_client.garbage_collect_object(
            left._target_id, False
        )
        return hits

    monkeypatch.setattr(retrieval.CorpusIndex, "_answer", littering)
    monkeypatch.setattr(retrieval, "_BYTES_PER_RELEASE", 1, raising=False)
    gc.disable()
    try:
        pieces = pack_documents(
            documents(dict.fromkeys(range(3), "red fox")), tokenizer_path(), 2
        )
    finally:
        gc.enable()
    assert_contiguous(pieces.toPandas(), 2)
    assert still_held == [False, False]
