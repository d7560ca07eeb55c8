"""Every training-data job against a plain Python version over whole small tables."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from riskloom.llm import chat, jobs
from riskloom.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def ids_of(name: str, texts: list[str | None], end: int) -> list[bytes]:
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    coded = tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [np.array([*c.ids, end], "<u4").tobytes() for c in coded]


def test_web_archives(spark, data):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in rows(data, "pages")}
    first = {}
    for page_id in sorted(pages):
        first.setdefault(pages[page_id], page_id)
    want = {(i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if first[p] == i else "revisit",
             None if first[p] == i else first[p]) for i, p in pages.items()}
    got = [tuple(r) for r in jobs.web_archives(spark, data).collect()]
    assert len(got) == len(want) and set(got) == want


def test_chat_digests(spark, data):
    turns = defaultdict(list)
    for r in sorted(rows(data, "conversations"), key=lambda r: (r["conv_id"], r["turn"])):
        turns[r["conv_id"]].append((r["role"] or "", r["text"] or ""))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = {}
    for conv_id, said in turns.items():
        loss = "".join(t for r, t in said if r == "assistant")
        want[conv_id] = (len(said), sha("".join(f"{r}\n{t}\n" for r, t in said)), len(loss), sha(loss))
    got = jobs.chat_digests(read_table(spark, data, "conversations")).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in got} == want and len(got) == len(want)
    assert all(r.formatted_chars > r.loss_chars for r in got)


def test_packed_sequences(spark, data):
    documents = rows(data, "documents")
    ids = dict(zip((r["doc_id"] for r in documents), ids_of("byte_bpe_50k.json", [r["text"] for r in documents], 0)))
    pieces = jobs.packed_sequences(spark, data).collect()
    at, filled = defaultdict(int), defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        own = ids[p.doc_id]
        assert p.start == at[p.doc_id] and p.doc_tokens == len(own) // 4
        assert p.ids_crc32 == zlib.crc32(own[4 * p.start:4 * (p.start + p.length)])
        at[p.doc_id] += p.length
    assert at == {i: len(own) // 4 for i, own in ids.items()}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert Counter(filled.values())[1024] >= len(filled) - 1 and max(filled.values()) <= 1024


def test_source_mixture(spark, data):
    documents = rows(data, "documents")
    size = {r["doc_id"]: len(WORD.findall(r["text"] or "")) for r in documents}
    source = {r["doc_id"]: r["source"] for r in documents}
    sizes = Counter()
    for i, n in size.items():
        sizes[source[i]] += n
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: k % 3 + 1 for k, s in enumerate(names)}
    target, free, left = {}, set(names), sum(sizes.values())
    while True:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 3 * sizes[s]}
        if not full:
            break
        target |= {s: 3 * sizes[s] for s in full}
        free, left = free - full, left - sum(3 * sizes[s] for s in full)
    target |= {s: level * weight[s] for s in free}
    got = jobs.source_mixture(spark, data).collect()
    assert Counter(r.doc_id for r in got) == Counter(list(size))
    taken = Counter()
    for r in got:
        assert r.size == size[r.doc_id] and r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(target[source[r.doc_id]])
        assert r.taken % max(1, r.size) == 0 and r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
    for s in names:
        assert abs(taken[s] - target[s]) <= max(100, 0.01 * target[s])
    assert sorted(got) == sorted(jobs.source_mixture(spark, data).collect())


def test_near_duplicates(spark, data):
    prints = {}
    for r in rows(data, "documents"):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "")
        words = WORD.findall(words)
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[r["doc_id"]] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    ids = sorted(prints)
    found = np.array([prints[i] for i in ids], np.uint64)
    near = np.bitwise_count(found[:, None] ^ found[None, :]) <= 4
    for _ in ids:
        labels = np.array([group[i] for i in ids])
        group = dict(zip(ids, np.where(near, labels[None, :], np.iinfo(np.int64).max).min(axis=1).tolist()))
        if (labels == [group[i] for i in ids]).all():
            break
    got = jobs.near_duplicates(spark, data).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", group[i]) for i in ids}
    assert len(got) == len(ids)


def test_token_table(spark, data):
    documents = sorted(rows(data, "documents"), key=lambda r: r["doc_id"])
    want, start = [], 0
    for r, own in zip(documents, ids_of("word_bpe_49k.json", [r["text"] for r in documents], 2)):
        want.append((r["doc_id"], start, len(own) // 4, zlib.crc32(own)))
        start += len(own) // 4
    assert sorted(tuple(r) for r in jobs.token_table(spark, data).collect()) == want


def test_nearest_vectors(spark, data):
    vectors = {r["vec_id"]: np.array(r["embedding"], np.float32).astype(float) for r in rows(data, "embeddings")
               if r["embedding"] is not None and None not in r["embedding"]}
    vectors = {i: v for i, v in vectors.items() if np.isfinite(v).all() and v.any()}
    got = defaultdict(list)
    for r in sorted(jobs.nearest_vectors(spark, data).collect(), key=lambda r: (r.query_id, r["rank"])):
        assert r.score == pytest.approx(float(vectors[r.query_id] @ vectors[r.vec_id]), abs=1e-12)
        got[r.query_id].append((-r.score, r.vec_id))
        assert r["rank"] == len(got[r.query_id])
    assert set(got) == {i for i in vectors if i % 20 == 0}
    hits = 0
    for q, found in got.items():
        best = sorted((-float(v @ vectors[q]), i) for i, v in vectors.items() if i != q)[:20]
        assert found == sorted(found) and len(found) == len(best)
        hits += len({i for _, i in best} & {i for _, i in found})
    assert hits >= 0.9 * 20 * len(got)


def test_document_quality(spark, data):
    want = {}
    for r in rows(data, "documents"):
        text = r["text"] or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        want[r["doc_id"]] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                             len(lines) - len(set(lines)), len(covered), failed)
    got = jobs.document_quality(spark, data).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in got} == want and len(got) == len(want)
    assert not any(r.kept and r.base_failed for r in got)


def test_licenses(spark, odd_dir):
    got = jobs.licenses(spark, odd_dir).collect()
    assert [(r.doc_id, r.license, r.similarity) for r in got] == [(15, "MIT", 1.0)]


@pytest.mark.parametrize("job", [
    jobs.licenses, jobs.web_archives, jobs.packed_sequences, jobs.source_mixture, jobs.near_duplicates,
    jobs.toxic_documents, jobs.token_table, jobs.nearest_vectors, jobs.document_quality, jobs.quality_scores, jobs.whitened_vectors])
def test_empty_tables(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_escapes_are_reversible():
    for text in ("<turn>", "<\\turn>", "\\</turn>", "####  ### User:", "<|endoftext|>", "<<text>", "#\\\\## Assistant:"):
        hidden = chat.escape(text)
        assert chat.unescape(hidden) == text
        assert not any(mark in hidden for mark in (*chat.MARKS, *chat.FOREIGN))
