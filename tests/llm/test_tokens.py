import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tessera.llm.tokens import PATTERN, detokenize, read_ranks, token_round_trip, tokenize


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_ids_equal_the_public_library(spark, sf_mid, ranks):
    public = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text").collect()}
    for row in token_round_trip(spark, sf_mid).collect():
        ids = np.array(public.encode_ordinary(texts[row.doc_id]), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_odd_texts(spark, ranks):
    texts = [None, "", " ", "a" * 20000, "  two  spaces     wide　 \n\n end  ", "don't I'll 12345 %%%% \0\x1c \x85 x", "日本語 text  next 👍🏽", "é è   b\x1f  c", "<|endoftext|>"]
    public = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = spark.createDataFrame([(t, i, 1) for i, t in enumerate(texts)], "text string, doc_id int, ids int")
    tokens = tokenize(rows, ranks)
    got = {r.doc_id: r for r in detokenize(tokens, ranks).collect()}
    for i, text in enumerate(texts):
        assert np.frombuffer(bytes(got[i].ids), "<u4").tolist() == public.encode_ordinary(text or "")
        assert bytes(got[i].decoded).decode() == (text or "")
    assert tokenize(rows.limit(0), ranks).collect() == []


def test_workers_forget_a_vocabulary_after_its_step(spark, ranks):
    docs = spark.createDataFrame([(i, f"some text {i}") for i in range(64)], "doc_id long, text string").repartition(8)
    assert tokenize(docs, ranks).where("n_tokens > 0").count() == 64

    def kept(batches):
        from tessera.llm.tokens import _codecs

        for _ in batches:
            yield pa.RecordBatch.from_pydict({"kept": [len(_codecs)]})

    assert {r.kept for r in docs.mapInArrow(kept, "kept long").collect()} == {0}
