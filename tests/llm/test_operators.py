"""Each operator against a brute-force version, an exact round trip or held-out accuracy.

All texts, chats and credentials here are made up for the tests.
"""

import base64
import bz2
import gzip
import os
import random
import re
import time
import urllib.parse
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, pre_tokenizers

import corpus_pipeline
from wayfare.llm import chat_format, ngram_join, secret_scan, toxicity, url_filter, word_cuts
from wayfare.llm.bpe_stream import BytePairTokenizer, TextDecoder, encode_and_decode
from wayfare.operators.components import connected_components
from wayfare.llm.decontamination import find_contamination
from wayfare.llm.embedding_dedup import near_duplicate_vectors
from wayfare.llm.language_id import LETTERS, WordWindows, identify_language, train
from wayfare.llm.ngram_join import ngram_jaccard_groups
from wayfare.llm.pieces import ByteWords
from wayfare.llm.queries import URL_RULES, document_languages, document_secrets, document_toxicity, read_vocabulary
from wayfare.llm.secret_scan import find_in_text, find_secrets, redacted
from wayfare.llm.sizes import is_small
from wayfare.llm.token_files import EliasFano, read_documents, read_token_files, write_token_files
from wayfare.llm.url_filter import filter_urls
from wayfare.operators import components
from wayfare.session import materialize

DOCUMENTS = "doc_id bigint, text string, source string"


def rows_by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def groups(nodes, links):
    """Smallest reachable node of each node."""
    label = {n: n for n in nodes}
    while True:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
        if not changed:
            return label


def varied_texts(rng, words, count):
    """Texts with near copies, exact copies, a common passage, and odd ones."""
    common = " ".join(rng.choices(words, k=30))
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(count)]
    for i in range(0, count, 4):
        changed = texts[0 if i % 8 else i].split()
        changed[rng.randrange(len(changed))] = "changed"
        texts.append(" ".join(changed))
    texts += [common + " " + t for t in texts[:10]] + texts[:5]
    return texts + [None, "", "  \n", "one", "One", "one two", "é" * 30_000]


def test_components_of_chain_star_and_loop(spark):
    edges = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {r.node: r.component_id for r in found} == {i: 1 for i in range(1, 21)} | {i: 100 for i in range(100, 130)}


def test_long_chains_take_few_rounds(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "materialize", lambda df, name: written.append(name) or materialize(df, name))
    found = connected_components(spark.createDataFrame([(i, i + 1) for i in range(1, 60)], "a bigint, b bigint")).collect()
    assert {r.node: r.component_id for r in found} == {i: 1 for i in range(1, 61)} and len(written) < 15


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_ngram_join_equals_brute_force(spark, n, percent):
    rng = random.Random(3)
    texts = varied_texts(rng, [f"w{i}" for i in range(300)], 60)
    found = rows_by_id(ngram_jaccard_groups(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCUMENTS), n, percent))

    def shingles(text):
        held = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(held[i : i + n]) for i in range(max(1, len(held) - n + 1))} if held else set()

    sets = [shingles(t) for t in texts]
    links = [
        (i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]
    label = groups(range(len(texts)), links)
    for i, s in enumerate(sets):
        assert (found[i].n_shingles, found[i].component_id, found[i].n_links) == (len(s), label[i], sum(i in x for x in links))


def test_unrelated_sets_of_frequent_shingles_share_no_fragment():
    rng = np.random.default_rng(4)
    frequent = np.ones(ngram_join.PLACES, bool)
    one, two = (np.unique(rng.integers(0, (1 << 64) - 1, 60, np.uint64)) for _ in range(2))
    near = np.sort(np.append(one[:-1], two[:1]))

    def keys(ngrams):
        return {k for own, _ in ngram_join.fragment_keys(ngrams, 90, frequent) for k in own.tolist()}

    assert keys(one) & keys(near) and not keys(one) & keys(two)


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_linked_sets_share_enough_of_their_first_ngrams(percent):
    rng = random.Random(7)
    for size in [*range(1, 40), 200, 333]:
        for _ in range(20):
            one = set(rng.sample(range(10_000), size))
            lost = rng.randint(0, size * (100 - percent) // 100)
            # The worst case: all differences are among the first n-grams.
            two = set(sorted(one)[lost:]) | {-i for i in range(1, rng.randint(1, size + 1))}
            if 100 * len(one & two) >= percent * len(one | two):
                looked_at = [ngram_join.first_ngrams(len(s), percent) for s in (one, two)]
                first = [set(sorted(s)[:k]) for s, (k, _) in zip((one, two), looked_at)]
                assert len(first[0] & first[1]) >= max(least for _, least in looked_at) > 0


def test_only_documents_that_may_link_are_cut_into_fragments(spark, monkeypatch):
    written = []

    def noted(df, name):
        table = materialize(df, name)
        if name == "fragments":
            written.append({r.doc_id for r in table.select("doc_id").distinct().collect()})
        return table

    monkeypatch.setattr(ngram_join, "materialize", noted)
    passage = " ".join(f"p{i}" for i in range(10))
    texts = [f"{passage} " + " ".join(f"d{i}w{j}" for j in range(190)) for i in range(20)]
    texts += [texts[3] + " more", texts[5]]
    found = rows_by_id(ngram_jaccard_groups(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCUMENTS)))
    assert {i: r.component_id for i, r in found.items()} == {i: i for i in range(20)} | {20: 3, 21: 5}
    assert written[0] == {3, 20}


def test_wide_rows_are_not_broadcast(spark):
    wide = materialize(spark.range(80).selectExpr("id", "repeat('x', 1000000) as text"), "wide")
    assert not is_small(wide) and is_small(wide.select("id"))


def test_common_fragments_are_summed_up_before_the_shuffle(spark, monkeypatch):
    plans = []

    def noted(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df, name)

    monkeypatch.setattr(ngram_join, "materialize", noted)
    text = " ".join(f"w{i}" for i in range(40))
    found = rows_by_id(ngram_jaccard_groups(spark.createDataFrame([(i, f"{text} v{i}", "x") for i in range(30)], DOCUMENTS)))
    assert {(r.component_id, r.n_links) for r in found.values()} == {(0, 29)} and not any("Window" in p for p in plans)


def test_contamination_equals_brute_force(spark):
    rng = random.Random(5)
    words = [f"t{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(words, k=k))) for i, k in enumerate((40, 13, 20, 5, 1))] + [(9, None), (10, "!"), (11, None)]
    items[7] = (11, items[0][1])
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(20)]
    texts += [t + " " + items[i % 4][1].upper() + " " + t for i, t in enumerate(texts[:8])] + [None, "", items[1][1], "É" + items[1][1]]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCUMENTS)
    found = rows_by_id(find_contamination(documents, spark.createDataFrame(items, "item_id bigint, text string")))

    def split(text):
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    for i, text in enumerate(texts):
        own, hit, named = split(text), set(), set()
        for item, passage in items:
            held = split(passage)
            size = min(13, len(held))
            for a in range(len(held) - size + 1 if held else 0):
                for b in range(len(own) - size + 1):
                    if own[b : b + size] == held[a : a + size]:
                        hit.update(range(b, b + size))
                        named.add(str(item))
        row = found[i]
        assert (row.n_words, row.n_hit, row.item_ids) == (len(own), len(hit), sorted(named))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((40, 16))
    vectors = np.concatenate((base, base[:20] + 0.25 * rng.standard_normal((20, 16)), base[:5], 3 * base[:5])).tolist()
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id bigint, embedding array<double>")
    found = rows_by_id(near_duplicate_vectors(table), "vec_id")
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = [(i, j) for i in range(len(units)) for j in range(i) if units[i] @ units[j] >= 0.9]
    label = groups(range(len(vectors) + len(odd)), links)
    for i, row in found.items():
        assert (row.n_links, row.component_id, row.kept) == (sum(i in x for x in links), label[i], label[i] == i)


def test_language_on_unseen_texts(spark):
    words = {"aa": ["kiro", "tamu", "sola"], "bb": ["brecht", "schlug", "wirft"], "cc": ["éauque", "çoire", "lèmoux"]}
    rng = random.Random(2)
    made = [(k, " ".join(rng.choices(w, k=20))) for k, w in words.items() for _ in range(20)]
    network = train([t for _, t in made], [k for k, _ in made], steps=60)
    texts = [" ".join(rng.choices(w, k=9)).title() for w in words.values()] + [None, "", "123 %%", "日本"]
    found = rows_by_id(identify_language(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCUMENTS), network))
    assert [found[i].lang_pred for i in range(6)] == ["aa", "bb", "cc", "und", "und", "und"]
    assert found[6].lang_pred in words and all(0 <= r.score <= 1 for r in found.values())


def test_languages_that_differ_in_the_order_of_syllables(spark):
    # Both made-up languages use the same Cyrillic syllables; only their order within a word tells them apart.
    syllables, rng = ["ка", "ми", "то", "ру", "не"], random.Random(8)
    pairs = [(a, b) for a in syllables for b in syllables if a < b]

    def text(k):
        return " ".join("".join(a + b if k == "aa" else b + a for a, b in rng.choices(pairs, k=2)) for _ in range(30))

    made = [(k, text(k)) for k in ("aa", "bb") for _ in range(60)]
    network = train([t for _, t in made], [k for k, _ in made], steps=300)
    found = rows_by_id(identify_language(spark.createDataFrame([(i, text("ab"[i % 2] * 2), "x") for i in range(40)], DOCUMENTS), network))
    assert sum(r.lang_pred == "ab"[i % 2] * 2 for i, r in found.items()) >= 38


def test_long_words_are_read_in_overlapping_windows():
    words = ["кот" * 9, "日本語" * 20, "short", "x" * 25]
    found = ByteWords(pa.array([" ".join(words)]), LETTERS)
    windows = WordWindows(found, np.arange(4))
    for place, word in enumerate(words):
        own = windows.owner == place
        start = found.starts[place]
        cores = [(a - start, b - start) for a, b in zip(windows.core_start[own], windows.core_end[own])]
        assert cores[0][0] == 0 and cores[-1][1] == len(word.encode()) and all(a[1] == b[0] for a, b in zip(cores, cores[1:]))
        assert all(word.encode()[a:b].decode() for a, b in cores)


def test_toxicity_learns_from_document_labels(spark):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in "bdfgk" for b in ("an", "el", "or", "im", "ut")]

    def text(toxic):
        sentences = [" ".join(rng.choices(words, k=8)) for _ in range(6)]
        sentences[3] += " vilewort" * toxic
        return ". ".join(sentences) + "."

    labels = [i % 3 == 0 for i in range(240)]
    model = toxicity.train([text(x) for x in labels], labels)
    unseen = text(True)
    table = spark.createDataFrame([(0, unseen, "x"), (1, text(False), "x"), (2, None, "x"), (3, "", "x")], DOCUMENTS)
    found = rows_by_id(toxicity.score_toxicity(table, model))
    assert [found[i].predicted for i in range(4)] == [1, 0, 0, 0]
    (span,) = found[0].offending
    assert "vilewort" in unseen[span.start : span.end] and "." not in unseen[span.start : span.end]


def test_only_drawn_texts_are_trained_on(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(toxicity, "train", lambda texts, labels, share: seen.append((list(texts), list(labels), share)))
    documents = spark.createDataFrame([(i, None if i == 7 else f"text {i}", "x") for i in range(2000)], DOCUMENTS)
    labels = spark.createDataFrame([(i, None if i % 10 == 1 else int(i % 10 == 0)) for i in range(2500)], "doc_id bigint, toxic int")
    toxicity.train_from(documents, labels, per_class=50)
    ((texts, toxic, share),) = seen
    assert 20 < sum(toxic) < 80 and 20 < len(toxic) - sum(toxic) < 80 and share == 250 / 2250
    assert all(y == (int(t.split()[1]) % 10 == 0) for t, y in zip(texts, toxic)) and "text 7" not in texts


@pytest.mark.parametrize("query", [document_toxicity, document_languages])
def test_held_out_accuracy(spark, data_root, query):
    folder = f"{data_root}/sf0.01"
    found = query(spark, folder).filter("held_out")
    if query is document_toxicity:
        truth = spark.read.parquet(f"{folder}/labels.parquet").filter("toxic is not null")
        hits = found.join(truth, "doc_id").selectExpr("predicted = toxic as hit")
    else:
        truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").filter("lang is not null")
        hits = found.join(truth, "doc_id").selectExpr("lang_pred = lang as hit")
    counts = {r.hit: r["count"] for r in hits.groupBy("hit").count().collect()}
    assert counts[True] > 0.95 * sum(counts.values()) > 100


def test_secrets_below_layers_of_encoding(spark):
    secret = "password=hunter2hunter2"
    packed = base64.b64encode(gzip.compress(b"see " + base64.b64encode(secret.encode()))).decode()
    wrapped = "é " + urllib.parse.quote(packed, safe="") + " end"
    ((kind, start, end, plain),) = find_in_text(wrapped)
    assert (kind, plain) == ("assign", False) and wrapped[:start] == "é " and wrapped[end:].lstrip("%3D") == " end"
    assert find_in_text("password=secret:abcdefghij") == []
    texts = [f"x {secret} y", wrapped, "AKIA" + "A" * 12 + " " + "0f" * 16, None, "", "%41%2541"]
    found = find_secrets(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCUMENTS))
    clean = rows_by_id(found.withColumn("text", redacted(found.text, found.secrets)))
    assert clean[0].text == "x [REDACTED] y" and clean[2].text == "[REDACTED] [REDACTED]"
    assert [clean[i].text for i in (3, 4, 5)] == texts[3:]


def test_every_copy_of_an_encoded_secret_is_found():
    inner = base64.b64encode(b"password=hunter2hunter2").decode()
    outer = base64.b64encode(f"a {inner} b".encode()).decode()
    text = f"{inner} and {inner}, {outer} %41 {outer}"
    places = [m.span() for m in re.finditer(f"{re.escape(inner)}|{re.escape(outer)}", text)]
    assert len(places) == 4 and find_in_text(text) == [("assign", *p, False) for p in places]


def test_secrets_are_counted_by_kind(spark, scratch):
    path = os.path.join(scratch, uuid.uuid4().hex)
    text = "password=hunter2hunter2 " + "0f" * 16 + " " + "1e" * 16
    spark.createDataFrame([(1, text, "x")], DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    (row,) = document_secrets(spark, path).collect()
    assert (row.n_assign, row.n_access, row.n_hex, row.spans) == (1, 0, 2, "assign:0:23,hex:24:56,hex:57:89")


@pytest.mark.parametrize("odd", ["\xa0", "\ufeff", "\u200d", "\0", "\x1b[31m", "\udcff"])
def test_encoded_secrets_beside_odd_characters(odd):
    packed = base64.b64encode(f"{odd} password=hunter2hunter2 {odd}".encode(errors="surrogateescape")).decode()
    assert find_in_text(f"see {packed} end") == [("assign", 4, 4 + len(packed), False)]


@pytest.mark.parametrize("width", [10, 64, 75, 76])
@pytest.mark.parametrize("newline", ["\n", "\r\n", "\n  "])
def test_secrets_in_wrapped_base64(width, newline):
    def wrapped(data):
        run = base64.b64encode(data).decode()
        return newline.join(run[i : i + width] for i in range(0, len(run), width))

    noise = random.Random(6).randbytes(300).hex(" ").encode()
    members = wrapped(gzip.compress(b"pass") + gzip.compress(b"word=hunter2hunter2 " + noise))
    text = f"as follows{newline}{members}\n\nend"
    start = text.index(members)
    assert ("assign", start, start + len(members), False) in find_in_text(text)
    # The secret lies across the end of a line.
    across = wrapped(b"." * (width * 3 // 4 - 12) + b" password=hunter2hunter2 " + b"." * 90)
    assert any(a < across.index("\n") < b for _, a, b, _ in find_in_text(across))


def test_data_that_unfolds_to_itself_ends(monkeypatch):
    data = gzip.compress(b"stands for data that holds itself")
    monkeypatch.setattr(secret_scan, "_unfold", lambda found: [(found, [(0, 0, len(found), False)])])
    assert find_in_text(base64.b64encode(data).decode()) == []


@pytest.mark.parametrize(("pack", "before"), [(zlib.compress, secret_scan.PIECE_BYTES - 12), (bz2.compress, 9 << 20), (gzip.compress, 70 << 20)])
def test_secrets_far_into_unpacked_data(pack, before):
    packed = base64.b64encode(pack(b"." * before + b" password=hunter2hunter2 " + b"." * 90_000)).decode()
    assert ("assign", 4, 4 + len(packed), False) in find_in_text(f"see {packed} end")


@pytest.mark.parametrize(("again", "last"), [("%" + "25" * 50_000, "3Dhunter2hunter2"), ("\\" + "u005c" * 20_000, "u003dhunter2hunter2")])
def test_escapes_that_are_escaped_many_times(again, last):
    text = f"password{again}{last}"
    began = time.monotonic()
    found = [s for s in find_in_text(text) if s[0] == "assign"]
    assert found == [("assign", 0, len(text), False)] and time.monotonic() - began < 5


def test_byte_level_encoding_equals_the_library(spark):
    vocabulary = read_vocabulary("byte_bpe_50k.json")
    library, own = Tokenizer.from_str(vocabulary), BytePairTokenizer(vocabulary)
    rng = random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "é", "日", "12", "'s", "'", ".", "<|endoftext|>", "\xa0", "\u0301", "😀", "!!", "\u088f", "\U00011de0"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(500)] + ["abc" * 3000, "=" * 5000]
    for text in texts:
        ids = own.encode(text)
        assert ids == library.encode(text, add_special_tokens=False).ids
        decoder = TextDecoder(own.bytes)
        assert "".join(decoder.feed([i]) for i in ids) + decoder.finish() == text
    rows = rows_by_id(encode_and_decode(spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts[:50], None])], DOCUMENTS), vocabulary))
    assert [rows[i].token_ids for i in range(50)] == [own.encode(t) for t in texts[:50]] and rows[50].n_tokens == 0


def test_character_kinds_are_those_of_the_library():
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((word_cuts.LETTER, r"\p{L}+"), (word_cuts.NUMBER, r"\p{N}+"), (word_cuts.SPACE, r"\s+")):
        found = pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(every)
        held = {ord(c) for text, _ in found for c in text}
        assert held == set(np.flatnonzero(word_cuts.character_kinds() == kind).tolist())


def test_token_files_round_trip(spark, scratch):
    vocabulary = read_vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_str(vocabulary)
    texts = ["Don't stop, İstanbul…", None, "", "a\u0301 12 <|endoftext|>", "x" * 3000, "one  two\nthree", "\U00011de0\U00011de0 a\u088f"] * 3
    path = os.path.join(scratch, uuid.uuid4().hex)
    write_token_files(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCUMENTS), vocabulary, 1, path)
    found, start = rows_by_id(read_token_files(spark, path, keep_ids=True)), 0
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (found[i].start, found[i].token_ids) == (start, ids)
        assert found[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    single = rows_by_id(read_documents(spark, path, [0, 5, 20, 99]))
    assert {i: r.token_ids for i, r in single.items()} == {i: found[i].token_ids for i in (0, 5, 20)}


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5, 5, 900], list(range(0, 9000, 7)), [0] * 600 + [10**9] * 300])
def test_elias_fano_selects_every_value(values):
    code = EliasFano.encode(np.array(values, np.int64))
    assert code.select(np.arange(len(values))).tolist() == values
    some = np.random.default_rng(1).permutation(len(values))[:9]
    assert code.select(some).tolist() == [values[i] for i in some]


def test_events_fold_into_messages(spark):
    events = [
        (1, 1, 0, "start", "user", "hi"),
        (1, 2, 1, "start", "assistant", "wro"),
        (1, 3, 1, "delta", None, "ng"),
        (1, 4, 2, "start", "user", "void"),
        (1, 5, 1, "regenerate", None, None),
        (1, 7, 1, "delta", None, "ht"),
        (1, 6, 1, "delta", None, "rig"),
        (1, 8, 0, "edit", None, "hello <end>"),
        (2, None, None, None, None, None),
    ]
    messages = chat_format.fold_events(spark.createDataFrame(events, "conv_id int, seq int, turn int, kind string, role string, text string"))
    shown = chat_format.render(messages)
    read = shown.select("conv_id", chat_format.read_turns(shown.formatted).alias("turns"), chat_format.read_learned(shown.formatted, shown.loss_mask).alias("learned"))
    found = rows_by_id(read, "conv_id")
    assert [tuple(t) for t in found[1].turns] == [("user", "hello <end>"), ("assistant", "right")] and found[1].learned == "right"
    assert [tuple(t) for t in found[2].turns] == [("", "")]


def test_messages_without_a_conversation_id_form_one(spark):
    messages = [(None, 1, "user", "hi"), (None, 2, "assistant", "hello"), (1, 1, "user", "hey")]
    shown = chat_format.render(spark.createDataFrame(messages, "conv_id int, turn int, role string, text string"))
    learned = chat_format.read_learned(shown.formatted, shown.loss_mask)
    found = rows_by_id(shown.withColumn("learned", learned), "conv_id")
    assert {k: r.learned for k, r in found.items()} == {None: "hello", 1: ""}


def test_urls_by_rule_and_by_template(spark):
    urls = [f"https://a{i}.example.com/en/{i}" for i in range(30)] + ["http://www.example.com/en/1?x=/", "HTTP://b.com", None, "no url", "x://H.org/en/7#f", "x://n.net/es/", "x://n.net/es/"]
    found = rows_by_id(filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), URL_RULES), "page_id")
    assert len(found) == len(urls) and {found[i].rule for i in range(30)} == {"example.com/en/"}
    assert (found[30].rule, found[30].verdict, found[30].path) == ("www.example.com/en/", "allow", "/en/1")
    assert (found[31].host, found[31].path, found[31].rule) == ("b.com", "", None)
    assert (found[32].host, found[33].host, found[34].host, found[34].verdict) == ("", "", "h.org", "block")


def test_deep_branches_are_judged_apart(spark):
    rules = [("block", "x.org/a/b/c/d/bad/"), ("allow", "x.org/a/b/c/d/good/")]
    urls = [f"http://x.org/a/b/c/d/{k}/{i}" for k in ("bad", "good") for i in range(30)] + ["http://y.org/a/b/c/d/bad/7", "http://y.org/a/b/c/d/good/7"]
    found = rows_by_id(filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), rules), "page_id")
    assert [(found[i].verdict, found[i].template) for i in (60, 61)] == [("block", "/a/b/c/d/bad/*"), ("allow", "/a/b/c/d/good/*")]


def test_long_chains_of_segments_take_few_steps(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(url_filter, "materialize", lambda df, name: steps.append(name) or materialize(df, name))
    start = "http://x.org" + "/loop" * 1000
    rules = [("block", "x.org" + "/loop" * 1000 + "/bad/"), ("allow", "x.org" + "/loop" * 1000 + "/good/")]
    urls = [f"{start}/bad/1", f"{start}/good/1", f"http://y.org{'/loop' * 1000}/bad/2", start, "http://x.org/loop"]
    found = rows_by_id(filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), rules), "page_id")
    assert [found[i].verdict for i in range(3)] == ["block", "allow", "block"] and found[3].template == "/loop" * 1000
    assert len(steps) < 12


def test_stages_keep_columns_that_clash_with_their_own(spark):
    rows = [(1, "password=hunter2hunter2 the words of this text", 0.25, "mine", "kept"), (2, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score double, lang_pred string, secrets string")
    (first, _) = corpus_pipeline.redact_secrets(spark, docs, "").orderBy("doc_id").collect()
    assert tuple(first) == (1, "[REDACTED] the words of this text", 0.25, "mine", "kept")
    labelled = docs.withColumn("lang", F.lit("en")).unionByName(docs.selectExpr("doc_id + 9 as doc_id", "'das ist ein wort' as text", "score", "lang_pred", "secrets", "'de' as lang"))
    kept = corpus_pipeline.keep_known_languages(spark, labelled, "")
    assert kept.columns == labelled.columns and {tuple(r)[2:5] for r in kept.filter("doc_id = 1").collect()} == {(0.25, "mine", "kept")}


def test_repeated_rows_stay_once(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text, "x"), (1, text, "x"), (2, text, "x"), (3, "other words", "x"), (3, "other words", "x"), (4, "alone", "x")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, DOCUMENTS), "")
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[3], rows[5]]


def test_empty_tables(spark):
    documents = spark.createDataFrame([], DOCUMENTS)
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert ngram_jaccard_groups(documents).count() == 0 and find_contamination(documents, items).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<double>")).count() == 0
    assert filter_urls(spark.createDataFrame([], "page_id bigint, url string"), URL_RULES).count() == 0
    assert find_secrets(documents).count() == 0 and identify_language(documents, train([], [])).count() == 0
