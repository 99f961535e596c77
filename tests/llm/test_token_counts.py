"""Token counts by pre-token against the SentencePiece library on whole texts."""

from __future__ import annotations

import os
import random

import pytest

from clickcredit.llm import token_counts, token_offsets

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")

ODD = [None, "", " ", "  ", "\n", "a ", "a  b", " a\n\n b ", "a▁b ▁ c", "é😀 ﬁ\x00x", "<s> </s><unk> <0x41>", "x" * 50_000]
DOCS = "doc_id long, text string, n_tokens string, `row` string"


def random_text(seed: int) -> str:
    pick = random.Random(seed)
    return "".join(pick.choices(["the", " ", " ", "  ", "ing", "Ω", "\n", "▁", ".", "12", "straße", "(", "--", "x²", "_", "%%%", "हिन्दी", "漢字"], k=pick.randrange(200)))


@pytest.mark.parametrize("most_shared", [0, 5, 100_000])
def test_counts_equal_the_library(spark, most_shared):
    model = token_offsets.model_bytes()
    texts = [*ODD, *(random_text(i) for i in range(200)), *["many copies of one text"] * 50]
    # Repeated ids, null ids and columns named like the result's.
    docs = spark.createDataFrame([(i // 2 if i % 7 else None, t, "x", "y") for i, t in enumerate(texts)], DOCS)
    library = token_offsets.OffsetEncoder(model).library
    want = [(i // 2 if i % 7 else None, len(library.encode(t or ""))) for i, t in enumerate(texts)]
    got = token_counts.count_tokens(docs, model, most_shared=most_shared).collect()
    order = lambda rows: sorted((a is None, a or 0, n) for a, n in rows)
    assert order(got) == order(want)


def test_no_documents_give_no_counts(spark):
    assert token_counts.count_tokens(spark.createDataFrame([], DOCS), token_offsets.model_bytes()).count() == 0


def test_models_with_pieces_across_words_are_refused():
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    proto = ModelProto.FromString(token_offsets.model_bytes())
    proto.pieces.add(piece="don't", score=-1.0, type=1)
    with pytest.raises(ValueError, match="reach over"):
        token_counts.pre_token_processor(proto.SerializeToString())


def test_stored_documents_report_bytes_and_the_limit(spark, tmp_path):
    texts = ["é", None, "a b " * 3000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in token_counts.document_token_counts(spark, str(tmp_path)).collect()}
    assert [rows[i].n_bytes for i in range(3)] == [2, 0, 12_000]
    assert [rows[i].over_limit for i in range(3)] == [False, False, True]
