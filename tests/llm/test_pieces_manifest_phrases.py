"""Sentence pieces, manifests and phrases against the library and brute force, over tables with odd rows."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import pyarrow as pa
import pytest
import sentencepiece

from lodestar.llm import manifest, phrases, pieces

H = lambda *p: hashlib.sha256("".join(p).encode()).hexdigest()
enc = lambda v: '-' if v is None else f"{len(str(v).encode())}:{v}"
def proofs_by_hand(rows):
    lv=lambda r,d=0: H(*[enc(x) for x in (r.doc_id,r.source,r.lang,None if r.n_chars is None else r.n_chars+d,r.text)])
    def tree(nodes):
        proofs=[[] for _ in nodes]; groups=[[i] for i in range(len(nodes))]
        while len(nodes)>1:
            nn=[];ng=[]
            for i in range(0,len(nodes),2):
                run=nodes[i:i+2]; nn.append(H(*run)); ng.append(sum(groups[i:i+2],[]))
                for k in range(len(run)):
                    for m in groups[i+k]: proofs[m].append((k==1, run[1-k] if len(run)==2 else ''))
            nodes,groups=nn,ng
        return nodes[0],proofs
    by={}
    for r in rows: by.setdefault(r.lang,[]).append(r)
    langs=sorted(by,key=lambda l:(l is not None,(l or '').encode())); sub={}; pr={}
    for l in langs:
        by[l].sort(key=lambda r:(r.doc_id is not None, r.doc_id or 0, lv(r))); sub[l],pr[l]=tree([lv(r) for r in by[l]])
    root,up=tree([sub[l] for l in langs]); out=[]
    for l,u in zip(langs,up):
        for r,p in zip(by[l],pr[l]):
            p=p+u; h=lv(r,1 if r.doc_id is not None and zlib.crc32(str(r.doc_id).encode())%7==0 else 0)
            for b,s in p: h=H(s,h) if b else H(h,s)
            out.append((r.doc_id,lv(r),sub[l],root,H(*[s for _,s in p]),h,h==root))
    return out


def phrases_by_hand(rows,least):
    f=collections.defaultdict(collections.Counter); n=collections.Counter()
    low=str.maketrans({chr(c):chr(c+32) for c in range(65,91)})
    for r in rows:
        g=r.lang if r.lang is not None else 'und'
        for p in re.split('[.,;:!?\n-\r]',(r.text or '').translate(low)):
            w=re.findall('[^ \t]+',p); n[g]+=len(w)
            for k in range(1,6):
                for i in range(len(w)-k+1): f[g][tuple(w[i:i+k])]+=1
    out=[]
    for g,c in f.items():
        cand={p:a for p,a in c.items() if len(p)>1 and a>=least}
        gone={p[i:j] for p,a in cand.items() for i in range(len(p)) for j in range(i+2,len(p)+1) if j-i<len(p) and cand[p[i:j]]<=a}
        rows=[]
        for p,a in cand.items():
            if p in gone: continue
            s,k=min((1000*a*n[g]//(c[p[:k]]*c[p[k:]]),k) for k in range(1,len(p)))
            rows.append((-s,-a,' '.join(p).encode(),c[p[:k]],c[p[k:]]))
        for rank,(s,a,p,l,r) in enumerate(sorted(rows)[:2000],1): out.append((g,rank,p.decode(),-a,l,r,n[g],-s))
    return out


@pytest.fixture(params=["odd", "sf0.001"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def documents(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet").collect()


def test_sentence_pieces_equal_the_library(spark, tables):
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.model_bytes())
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for row in documents(spark, tables):
        ids = library.encode(row.text or "")
        want.append((row.doc_id, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))))
    got = [tuple(r) for r in pieces.document_round_trips(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_odd_texts_and_ids_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.model_bytes())
    rng = random.Random(4)
    texts = ["", " ", "\x00", "x" * 3000, " " * 90, "é🙂中文", "▁▁a ▁b"] + ["".join(rng.choices("ab the in  ▁\n中é🙂<s>12,.\u0301", k=30)) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate([*texts, None])], "doc_id int, text string, ids int")
    encoded = pieces.encode_documents(docs, pieces.model_bytes())
    assert dict(encoded.collect()) == dict(enumerate([*map(library.encode, texts), []]))
    assert dict(pieces.decode_documents(encoded, pieces.model_bytes()).collect()) == dict(enumerate([*(library.decode(library.encode(t)) for t in texts), ""]))
    coder = pieces.PieceCoder(pieces.model_bytes())
    for _ in range(3000):
        ids = [rng.choice([rng.randrange(32000), rng.randrange(3, 259), rng.randrange(3), 259]) for _ in range(rng.randint(0, 8))]
        assert coder.decode(ids) == library.decode(ids)


@pytest.mark.parametrize("levels", [2, 10])
def test_proofs_equal_those_made_by_hand(spark, data_dir, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    tables = os.path.join(data_dir, "odd")
    got = [tuple(r) for r in manifest.document_proofs(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(proofs_by_hand(documents(spark, tables)), key=str)


def test_phrases_equal_those_counted_by_hand(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    got = [tuple(r) for r in phrases.document_phrases(spark, tables).collect()]
    assert sorted(got) == sorted(phrases_by_hand(documents(spark, tables), 100))


def test_a_task_sends_the_sum_of_its_counts(monkeypatch):
    rows = [("en", f"made up {i % 7}", 3, i) for i in range(90)]
    batches = [pa.RecordBatch.from_pydict(dict(zip(("lang", "phrase", "words", "n"), zip(*rows[i : i + 9])))) for i in range(0, 90, 9)]
    want = collections.Counter()
    for _, phrase, _, n in rows:
        want[phrase] += n
    sent = [r for b in phrases._added_up(iter(batches)) for r in b.to_pylist()]
    assert len(sent) == 7 and {r["phrase"]: r["n"] for r in sent} == want
    monkeypatch.setattr(phrases, "HELD_PHRASES", 7)
    found = collections.Counter()
    for r in (r for b in phrases._added_up(iter(batches)) for r in b.to_pylist()):
        found[r["phrase"]] += r["n"]
    assert found == want and not list(phrases._added_up(iter([])))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id bigint, source string, lang string, n_chars bigint, text string")
    assert manifest.merkle_manifest(empty).count() == 0
    assert phrases.collocations(empty).count() == 0
    assert pieces.encode_documents(empty, pieces.model_bytes()).count() == 0
