"""Corpus operators against plain versions, on small rows made up for the tests."""

import base64
import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import (
    chat, decontamination, language, language_model, near_duplicates, packing, personal_data, quality, token_archive, tokens,
    web_archives, words,
)
from strata.llm.fm_index import suffix_array
from strata.llm.wavelet import WaveletMatrix

BLANK_WORD = re.compile("[^\x20\x09-\x0d]+")


def sentence(rng, size, prefix=""):
    return " ".join(f"{prefix}{rng.choice('abcdefghij')}{rng.randrange(60)}" for _ in range(size))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, nulls, empty and very long texts, and columns whose names
    the operators use themselves."""
    rng = random.Random(3)
    base = sentence(rng, 120)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), None, "", "  \n ", "one two", "ONE two", sentence(rng, 30_000), *(sentence(rng, 80) for _ in range(20))]
    rows = [(i, t, "x" if i % 2 else None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score int").repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_words_are_split_and_hashed_like_the_pattern():
    column = pa.array(["a b\tcé", None, "", " ", "b a b"])
    data, offsets = words.utf8(column)
    found = words.split(data, offsets, words.BLANK)
    plain = [w for t in column.to_pylist() for w in BLANK_WORD.findall(t or "")]
    assert [data[a:b].tobytes().decode() for a, b in zip(found.starts, found.ends)] == plain
    hashed = words.hashes(data, found.starts, found.ends)
    assert len(set(hashed.tolist())) == len(set(plain)) and hashed[1] == hashed[3]


def test_language_by_context_trees(spark):
    rng = random.Random(1)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    rows = [(i, make("abcde" if i % 2 else "defgh"), "one" if i % 2 else "two") for i in range(200)]
    rows += [(900, None, "one"), (901, "123 ½ ² ① ...", None), (902, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(frame.where("doc_id < 100"))
    found = {r["doc_id"]: r for r in language.predict(frame, model).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[100:200])
    assert [found[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3
    none = language.predict(frame, language.train(frame.where("false"))).collect()
    assert {r["lang_pred"] for r in none} == {"und"} and len(none) == len(rows)


def test_documents_keep_their_own_scores(spark):
    rows = [(i, "some plain words", "one", 7.5) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double").selectExpr("*", "'x' AS lang_pred", "'y' AS _language")
    assert sorted(map(tuple, language.keep_known_language(docs).collect())) == [(*r, "x", "y") for r in rows]


def test_copies_take_no_place_in_language_training(spark):
    texts = [f"text number {i}" for i in range(40)]
    rows = [(t, "one") for t in [*texts, *["copied"] * 3000]] + [("other", "two")]
    languages, counts = language.train(spark.createDataFrame(rows, "text string, lang string"), sample_rows=50)
    trained = {k: counts[counts[:, 0] == i, 2].sum() for i, k in enumerate(languages)}
    assert trained == {"one": sum(map(len, [*texts, "copied"])), "two": len("other")}


def test_suffix_array_and_wavelet_matrix():
    values = np.append(np.tile(np.random.default_rng(0).integers(0, 3, 300), 3), 3)
    assert suffix_array(values).tolist() == sorted(range(len(values)), key=lambda i: values[i:].tolist())
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.of(values).to_bytes())
    assert (matrix.values() == values).all() and (matrix.access(np.arange(len(values)))[0] == values).all()
    assert matrix.occurrences(2).tolist() == np.flatnonzero(values == 2).tolist() and len(matrix.occurrences(9)) == 0


@pytest.mark.parametrize("block", [1, 1 << 24])
def test_benchmark_passages_are_found_and_removed(spark, docs, texts, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    passage = " ".join(texts[0].split()[20:40])
    items = spark.createDataFrame([(1, passage.upper()), (2, "two"), (3, None), (4, "")], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.search_shards(decontamination.index_shards(docs), items).collect()}
    assert found[0]["items"] == found[2]["items"][:1] == ["1"] and (found[0]["starts"], found[0]["ends"]) == ([20], [40])
    assert found[6]["items"] == ["2"] and found[3]["n_words"] == 0 and len(found) == len(texts)
    left = decontamination.remove_benchmark(docs, items)
    assert left.columns == docs.columns and left.count() == docs.count()
    assert not any(r["items"] for r in decontamination.search_shards(decontamination.index_shards(left), items).collect())


def test_token_ids_equal_the_tokenizers():
    encoder = tokens.WordEncoder(tokens.tokenizer_text())
    odd = ["", None, "don't STOP l'ÉTÉ—ok <|endoftext|>", "3×4 ÷ foo_bar@x.com", "á İ ß 漢字", "x\x1cy"]
    ids, first = encoder.encode(*words.utf8(pa.array(odd)), 0)
    for text, a, b in zip(odd, first, first[1:]):
        assert ids[a:b].tolist() == [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_packing_is_gapless_and_close_to_the_bound(docs):
    rows = packing.pack_documents(docs).toPandas().sort_values(["sequence_id", "offset"])
    before = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
    assert (before == rows["offset"]).all() and rows.groupby("sequence_id")["length"].sum().max() <= packing.SEQUENCE
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // packing.SEQUENCE) + 1
    assert [zlib.crc32(np.array(x, "<u4").tobytes()) for x in rows["ids"]] == rows["ids_crc32"].tolist()
    assert packing.pack_documents(docs.where("false")).count() == 0


def test_token_archive_round_trip(spark, docs, texts, tmp_path):
    token_archive.write_archive(docs, str(tmp_path / "archive"))
    rows = sorted(token_archive.read_documents(spark, str(tmp_path / "archive")).collect())
    encode, start, placed = tokens.WordEncoder(tokens.tokenizer_text()).tokenizer.encode, 0, []
    for (doc_id, text), row in zip(sorted(texts.items()), rows, strict=True):
        ids = np.array([*encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        placed += [(doc_id, start + k, k, int(x)) for k, x in enumerate(ids)]
        start += len(ids)
    path, common = str(tmp_path / "archive"), Counter(x for *_, x in placed).most_common(1)[0][0]
    for token_id in (2, common, 60_000, 1 << 20):
        found = sorted(map(tuple, token_archive.find_token(spark, path, token_id).collect()))
        assert found == [p[:3] for p in placed if p[3] == token_id]
    counts = dict(map(tuple, token_archive.count_tokens(spark, path, [common, 2, 60_000, 1 << 20]).collect()))
    assert counts == {x: sum(p[3] == x for p in placed) for x in (common, 2, 60_000, 1 << 20)}
    places = [0, 5, 77, start - 1]
    assert sorted(map(tuple, token_archive.tokens_at(spark, path, [*places, start, -1]).collect())) == [(p, placed[p][3]) for p in places]


def test_arc_records_become_warc_records(spark, tmp_path):
    first = b"1 0 Made-up\nURL IP-address Archive-date Content-type Archive-length\n"
    bodies = [b"HTTP/1.1 200 OK\r\nKey: %d\r\n\r\n" % i + x for i, x in enumerate([b"same", b"", b"same", "é\r\n\r\n".encode()])]
    parts = [b"filedesc://a.arc 0.0.0.0 20260101000000 text/plain %d\n" % len(first) + first]
    parts += [b"http://x/a b 1.2.3.4 20260101000000 text/html %d\n" % len(b) + b for b in bodies]
    archives = spark.createDataFrame([("a.arc", bytearray(b"\n".join(parts) + b"\n"))], "path string, content binary")
    web_archives.write_warc(web_archives.mark_revisits(web_archives.records_of(archives, "Key")), str(tmp_path / "warc"))
    rows = {r["key"]: r for r in web_archives.warc_records(spark, str(tmp_path / "warc")).collect()}
    assert [rows[k]["record_type"] for k in "0123"] == ["revisit", "response", "response", "response"]
    assert rows["0"]["refers_to"] == "2" and rows["1"]["payload_digest"] == base64.b32encode(hashlib.sha1(b"").digest()).decode()


def test_language_model_counts_and_gain(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, 60, "p" if i % 2 else "q")) for i in range(300)] + [(900, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    scored = {r["doc_id"]: r for r in language_model.score(frame, *language_model.train(frame.where("doc_id < 200"))).collect()}
    seen = Counter(w for _, t in rows[:200] for w in [*t.split(), None])
    total, kinds = sum(seen.values()), len(seen)
    for i, text in rows[195:]:
        parts = [*(text or "").split(), None]
        base = sum(np.log10((seen[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in parts)
        assert scored[i]["n_tokens"] == len(parts) and scored[i]["n_known"] == sum(seen[w] > 0 for w in parts)
        assert scored[i]["base_score"] == pytest.approx(base)
    apart = [scored[i] for i in range(200, 300)]
    assert sum(r["score"] for r in apart) > sum(r["base_score"] for r in apart)


def test_personal_data_by_format_and_by_context(spark):
    # Invented numbers and addresses.
    rows = [(i, f"Line\nplease call: +1 (555) 010-{1000 + i} now") for i in range(5)]
    rows += [(50, "please call: 5550109999."), (51, None), (52, "a@b a.b@c.d.e 1.2.3.999 10.0.0.1 " + "7" * 5000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(frame).collect()}
    assert masked[0] == "Line\nplease call: [PHONE] now" and masked[50] == "please call: [PHONE]." and masked[51] is None
    assert masked[52].startswith("a@b [EMAIL] 1.2.3.999 [IP] 777")


def test_whole_identifiers_are_masked_by_context(spark):
    # Invented numbers and addresses.
    rows = [(i, f"please call: +1 (555) 010-{1000 + i} now\nplease write: a{i}@example.com now") for i in range(20)]
    numbers = ["555 010 9999", "55 50 10 99", "(555) 010-9998", "555.010.9997", "555 - 010 - 9996", "5550109995"]
    addresses = ["ann at example.com", "ann dot lee at example dot com", "ann (at) example (dot) org", "ann @ example.net"]
    rows += [(100 + i, f"please call: {x}, or 7 others") for i, x in enumerate(numbers)]
    rows += [(200 + i, f"please write: {x}, or look at this") for i, x in enumerate(addresses)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(frame).collect()}
    assert {masked[100 + i] for i in range(len(numbers))} == {"please call: [PHONE], or 7 others"}
    assert {masked[200 + i] for i in range(len(addresses))} == {"please write: [EMAIL], or look at this"}


def test_numbers_beside_finds_stay_candidates():
    # Invented numbers and addresses.
    text = "call 5550109999 10.0.0.1 or 555 010 9998 3rd floor, 12 men"
    found = personal_data.candidates(text, personal_data.known_formats(text))
    assert [text[a:b] for a, b in found] == ["5550109999", "555 010 9998"]


@pytest.mark.parametrize("large", [1 / 1000, 1 / 20])
def test_near_duplicates_match_all_pairs(docs, texts, monkeypatch, large):
    monkeypatch.setattr(near_duplicates, "LARGE_CLASS", large)
    sets = {}
    for i, text in texts.items():
        w = BLANK_WORD.findall(text.lower())
        sets[i] = set(zip(*(w[k:] for k in range(4)))) if len(w) > 3 else {tuple(w)} - {()}
    component = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = min(component[i], component[j])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), component[i]) for i in sets}
    assert near_duplicates.near_duplicates(docs.where("false")).count() == 0


def test_documents_are_dropped_on_shingles_of_five_words(spark):
    base = [f"w{i}" for i in range(400)]
    changed = ["changed" if i % 40 == 20 else w for i, w in enumerate(base)]  # 0.82 alike by four words, 0.78 by five
    docs = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(changed)), (3, " ".join(base))], "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()} == {1}
    assert {r["doc_id"] for r in near_duplicates.keep_one_of_each(docs).collect()} == {1, 2}


def test_many_short_texts_are_described_apart():
    texts = [f"short text {i % 4500}" for i in range(9000)]
    batch = pa.record_batch([pa.array(range(9000)), pa.array(texts)], ["doc_id", "text"])
    made = pa.Table.from_batches(near_duplicates._describe(iter([batch])))
    assert made["doc_id"].to_pylist() == list(range(9000)) and set(made["n_shingles"].to_pylist()) == {1}
    keys = made["set_key"].to_pylist()
    assert keys[:4500] == keys[4500:] and len(set(keys)) == 4500
    sets = pa.Table.from_batches(near_duplicates._full_sets(iter([batch])))["shingles"].to_pylist()
    assert sets[:4500] == sets[4500:] and len({x for x, in sets}) == 4500


def test_hidden_links_are_found_in_blocks():
    shingles = [list(range(100)), list(range(8, 108)), list(range(300, 400))]
    table = pa.table({"node": [1, 2, 3], "component": [1, 2, 3], "asks": [True, False, False], "shingles": shingles})
    assert near_duplicates._similar(table).to_pylist() == [{"src": 1, "dst": 2}]


def test_turns_are_located_in_any_appending_template():
    # Made-up turns that hold the template's own marks.
    turns = [("user", r"\### assistant: </turn> ok"), ("assistant", " x </turn>")] * 20
    text, spans = chat.locate_turns(turns)
    assert [chat.unescape(text[b:c]) for _, b, c, _ in spans] == [t for _, t in turns]
    newest_first = lambda turns: "".join(t for _, t in reversed(turns))
    assert chat.locate_turns([("user", "a"), ("assistant", "b")], newest_first)[1] is None


def test_quality_counts_and_cascade(docs, texts):
    rows = {r["doc_id"]: r for r in quality.judged(docs, with_counts=True).collect()}
    short = {r["doc_id"]: r["rejected_by"] is None for r in quality.judged(docs).collect()}
    for i, text in texts.items():
        w = BLANK_WORD.findall(text)
        triples = Counter(zip(w, w[1:], w[2:]))
        covered = {k + j for k in range(len(w) - 2) if triples[tuple(w[k : k + 3])] > 1 for j in range(3)}
        assert (rows[i]["n_words"], rows[i]["n_repeat_words"], rows[i]["word_chars"]) == (len(w), len(covered), sum(map(len, w)))
        assert short[i] == (rows[i]["rejected_by"] is None)


@pytest.mark.parametrize("change", [
    language.keep_known_language,
    near_duplicates.keep_one_of_each,
    lambda docs: decontamination.remove_benchmark(docs, docs.selectExpr("doc_id AS item_id", "text").where("doc_id = 0")),
    personal_data.mask_personal_data,
    lambda docs: language_model.score(docs, *language_model.train(docs)),
])
def test_extra_columns_keep_their_values(spark, change):
    """Columns named like those that the operators make for themselves, a row without
    an id, and an empty table. The texts are made up for the test."""
    extra = ["row", "node", "spans", "text_key", "starts", "ends", "known", "rare_words", "frequent_base", "document", "items"]
    rows = [(i, "write to a@b.com or " + sentence(random.Random(i), 30), "en") for i in (0, 1, 2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", *(f"'{c}' AS {c}" for c in extra))
    changed = change(docs)
    found = changed.collect()
    assert {r["doc_id"] for r in found} == {0, 1, 2, None} and len(found) == 4
    assert all(r[c] == c for r in found for c in extra)
    assert change(docs.where("false")).count() == 0
