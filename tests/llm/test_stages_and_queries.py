"""The registered corpus queries against plain Python, column by column, on documents with nulls, repeated rows and very long texts."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pytest

pytest.importorskip("sentencepiece")

from quadro.llm import queries
from quadro.llm.fertility_rules import judge_documents, keep_good_documents
from quadro.llm.rank_language import keep_identified, learn_profiles, strangeness_limit
from quadro.llm.secret_scan import redact_secrets
from tests.conftest import data_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder():
    return str(data_root() / "odd")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in queries.documents(spark, folder).select("doc_id", "text").collect()}


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def held_out(doc_id: int, folds: int, fold: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % folds == fold


def test_sentence_pieces(spark, folder, texts):
    import sentencepiece

    codec = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))
    for doc_id, r in by_id(queries.encoded_pieces(spark, folder)).items():
        ids = codec.encode(texts[doc_id])
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(codec.decode(ids)))


def test_secrets(spark, folder, texts):
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = by_id(queries.secret_spans(spark, folder))
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = [("assign", m) for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        kinds = [kind for kind, _ in spans]
        listed = [f"{kind}:{m.start()}:{m.end()}" for kind, m in sorted(spans, key=lambda s: (s[1].start(), ("assign", "access", "hex").index(s[0])))]
        r = found[doc_id]
        assert (r.n_assign, r.n_access, r.n_hex, r.base_sha256) == (kinds.count("assign"), kinds.count("access"), kinds.count("hex"), sha(",".join(listed)))
        assert set(listed) <= set(r.spans.split(","))
    assert any(r.n_assign != r.n_access for r in found.values())


def test_quality_rules(spark, folder, texts):
    found = by_id(queries.quality_verdicts(spark, folder))
    for doc_id, text in texts.items():
        words = WORD.findall(text)
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        times = Counter(runs)
        repeated = {k + j for k, run in enumerate(runs) if times[run] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        r = found[doc_id]
        expected = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and (not r.kept or not r.base_failed)


def test_fingerprints_shards_and_folds(spark, folder, texts):
    ids = sorted(texts)
    edits = by_id(queries.edit_fingerprints(spark, folder))
    for doc_id, after in zip(ids, ids[1:] + ids[:1], strict=True):
        text = texts[doc_id]
        cut = len(text) // 4
        assert (edits[doc_id].n_chars, edits[doc_id].edited_sha256) == (len(text), sha(text[: len(text) - cut] + texts[after][:cut]))
    shards = by_id(queries.byte_shards(spark, folder))
    assert all((r.size, r.text_crc32) == (len(texts[i].encode()) + 1, zlib.crc32(texts[i].encode())) for i, r in shards.items())
    for shard in range(16):
        assert sorted(r.slot for r in shards.values() if r.shard == shard) == list(range(sum(r.shard == shard for r in shards.values())))
    for query, folds, fold in ((queries.document_languages, 4, 2), (queries.document_quality, 5, 0), (queries.language_model_scores, 7, 2)):
        found = by_id(query(spark, folder))
        assert found.keys() == texts.keys() and all(r.held_out == held_out(i, folds, fold) for i, r in found.items())


def test_packed_pieces_hold_every_id_in_order(spark, folder, texts):
    import numpy as np
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    ids = {i: np.array([*own.encode(t, add_special_tokens=False).ids, 2], "<u4") for i, t in texts.items()}
    next_start, next_offset = dict.fromkeys(ids, 0), {}
    rows = queries.packed_sequences(spark, folder).collect()
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == next_start[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        next_start[r.doc_id] += r.length
    assert next_start == {i: len(own) for i, own in ids.items()}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == next_offset.get(r.sequence_id, 0)
        next_offset[r.sequence_id] = r.offset + r.length
    assert all(n <= 4096 and n & (n - 1) == 0 for n in next_offset.values())


def test_stages_keep_columns_of_any_name(spark, folder):
    names = ["row", "_row", "spans", "measures", "bands", "band_lang", "kept"]
    docs = queries.documents(spark, folder)
    docs = docs.selectExpr("*", *(f"doc_id AS `{name}`" for name in names))
    model = queries.tokenizer_file("piece_bpe_32k.model")
    kept = {r.doc_id for r in judge_documents(docs, model).where("kept").collect()}
    good = keep_good_documents(docs, model)
    assert {r.doc_id for r in good.collect()} == kept
    for out in (good, redact_secrets(docs)):
        assert out.columns == docs.columns
        assert out.where(" OR ".join(f"`{name}` <> doc_id" for name in names)).isEmpty()


def test_a_corpus_without_labels_keeps_texts_with_letters(spark, folder):
    docs = queries.documents(spark, folder).selectExpr("doc_id", "text", "CAST(NULL AS string) AS lang")
    profiles = learn_profiles(docs)
    kept = {r.doc_id for r in keep_identified(docs, profiles, strangeness_limit(docs, profiles)).collect()}
    assert kept == {r.doc_id for r in docs.collect() if any(c.isalpha() for c in r.text or "")}
