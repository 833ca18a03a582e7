"""Token ids, shards and the whole pipeline."""

import os
from collections import Counter

import numpy as np
import tiktoken

import corpus_pipeline
from recolab.llm.byte_bpe import PATTERN, RANKS_FILE, decode_documents, encode_documents, read_ranks
from recolab.llm.sharding import shard_documents
from test_dedup import prose


def test_encoding_matches_the_tokenizer_library(documents, real):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = [(1, None), (2, ""), (2, ""), (None, "it's  <|endoftext|>\r\n\n x"), (4, "日本語 😀é 12345    "), (5, "word " * 5000), (6, "z" * 3000)]
    for docs in (documents(odd), real("documents"), documents([])):
        coded = decode_documents(encode_documents(docs, ranks), ranks).collect()
        wanted = Counter((r.doc_id, np.array(library.encode_ordinary(r.text or ""), np.uint32).tobytes(), (r.text or "").encode()) for r in docs.collect())
        assert Counter((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in coded) == wanted


def test_shards_are_even_and_keep_equal_texts_together(documents):
    rows = [(i, "a third of all rows" if i % 3 == 0 else prose(3, i // 4)) for i in range(400)] + [(None, None), (3, "a third of all rows")]
    found = shard_documents(documents(rows)).collect()
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(found) == len(rows) and set(slots) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    homes = {}
    for r in found:
        homes.setdefault((r.text_crc32, r.size), set()).add(r.shard)
    split = [h for h in homes.values() if len(h) > 1]
    assert len(split) <= 8
    assert shard_documents(documents([])).count() == 0


def test_pipeline_keeps_columns_and_drops_copies(spark, real, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = real("documents")
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
    left = docs.count()
    assert 0 < left < count
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.count() == left and tokens.where("n_tokens = 0").count() == 0
