"""Token counts of whole texts, added up from the piece counts of their pre-tokens.

A pre-token starts at a run of spaces, or where a Latin letter is followed by something
else, and ends with its next run of letters. No piece of a supported model reaches
over its start, so a text has as many tokens as its pre-tokens have together. Each distinct pre-token of the corpus is cut into
pieces once; documents only meet the resulting counts, never the ids.

Pre-tokens that many documents share would be hot keys of that join. A bounded
number of the most frequent ones is handed to the tasks that read the texts, and
only the rest is joined by shuffle.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.common import frequent_from, read_table, stored
from clickcredit.llm.token_offsets import model_bytes

LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Spaces with letters, or spaces with other signs and letters; either part may be missing.
PRE_TOKEN = re.compile(f"[ ▁]+[{LATIN}]+|[ ▁]*[^ ▁{LATIN}]+[{LATIN}]*|[ ▁]+")
#: What no piece may hold: something before a space, or after a letter.
REACHING = re.compile(f"[^▁]▁|[{LATIN}][^{LATIN}]")
#: Pre-tokens of more characters are looked up by their digest.
LONGEST_KEY = 32
#: Most pre-tokens whose counts every task gets; each takes at most 64 characters.
MOST_SHARED = 100_000
#: Distinct pre-tokens that a task holds before it hands them on.
MOST_HELD = 200_000
#: Tokens from which a document no longer fits a context window.
CONTEXT_TOKENS = 4096


def pre_tokens(text: str | None) -> Counter[str]:
    """How often each pre-token occurs; the space that the library puts before a text belongs to the first."""
    return Counter(PRE_TOKEN.findall(" " + text)) if text else Counter()


def key_of(pre_token: str) -> str:
    """The pre-token itself, or its digest, which has no leading space, if it is long."""
    return pre_token if len(pre_token) <= LONGEST_KEY else hashlib.sha256(pre_token.encode()).hexdigest()


@lru_cache(maxsize=1)
def pre_token_processor(model: bytes):
    """A processor for pre-tokens as they stand, from the bytes of a SentencePiece model.

    Raises ValueError if pieces of the model can reach over the start of a
    pre-token, or if it changes texts beyond marking their spaces.
    """
    from sentencepiece import SentencePieceProcessor
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    proto = ModelProto.FromString(model)
    rules = proto.normalizer_spec
    plain = rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
    if not plain or rules.precompiled_charsmap or proto.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError("the model rewrites texts, so pre-tokens cannot be counted on their own")
    kinds = ModelProto.SentencePiece
    cut = [p.piece for p in proto.pieces if p.type in (kinds.NORMAL, kinds.USER_DEFINED, kinds.UNUSED)]
    if any(map(REACHING.search, cut)):
        raise ValueError("the model has pieces that reach over the start of a pre-token")
    rules.add_dummy_prefix = False
    return SentencePieceProcessor(model_proto=proto.SerializeToString())


def distinct_pre_tokens(texts: DataFrame) -> DataFrame:
    """(pre_token, n_texts) of the single column of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(pre_tokens(text.as_py()).keys())
                if len(held) > MOST_HELD:
                    yield pa.RecordBatch.from_pydict({"pre_token": list(held), "n_texts": list(held.values())})
                    held.clear()
        if held:
            yield pa.RecordBatch.from_pydict({"pre_token": list(held), "n_texts": list(held.values())})

    return (
        texts.mapInArrow(count, "pre_token string, n_texts long")
        .groupBy("pre_token")
        .agg(F.sum("n_texts").alias("n_texts"))
    )


def piece_counts(distinct: DataFrame, model: bytes) -> DataFrame:
    """(key, n_texts, n_pieces) of distinct pre-tokens."""

    @F.arrow_udf("key string, n_pieces int")
    def pieces(found: pa.Array) -> pa.Array:
        values = found.to_pylist()
        ids = pre_token_processor(model).encode(values, num_threads=1)
        columns = [pa.array(map(key_of, values), pa.string()), pa.array(map(len, ids), pa.int32())]
        return pa.StructArray.from_arrays(columns, names=["key", "n_pieces"])

    return distinct.select("n_texts", pieces("pre_token").alias("counted")).select("n_texts", "counted.*")


def count_tokens(
    docs: DataFrame, model: bytes, keep: Sequence[str] = ("doc_id",), text: str = "text", most_shared: int = MOST_SHARED
) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` and ``n_tokens``, its number of tokens as a long.

    Begin, end and added special tokens are not counted; their strings inside a
    text are ordinary text. Null and empty texts have no tokens. Repeated rows
    and ids are counted row by row, and columns not in ``keep`` play no part.
    """
    pre_token_processor(model)
    pieces = stored(piece_counts(distinct_pre_tokens(docs.select(text)), model), "pre-tokens")
    least = frequent_from(pieces, "n_texts", most_shared)
    shared = {r.key: r.n_pieces for r in pieces.where(F.col("n_texts") >= least).select("key", "n_pieces").collect()}

    @F.arrow_udf("n_shared long, others map<string, int>")
    def look_up(texts: pa.Array) -> pa.Array:
        totals, others = [], []
        for value in texts:
            total, rest = 0, []
            for pre_token, n in pre_tokens(value.as_py()).items():
                key = key_of(pre_token)
                found = shared.get(key)
                if found is None:
                    rest.append((key, n))
                else:
                    total += found * n
            totals.append(total)
            others.append(rest)
        columns = [pa.array(totals, pa.int64()), pa.array(others, pa.map_(pa.string(), pa.int32()))]
        return pa.StructArray.from_arrays(columns, names=["n_shared", "others"])

    # Row numbers hold for later steps only because they are stored.
    rows = stored(
        docs.select(F.struct(*keep).alias("doc"), look_up(text).alias("found"))
        .select("doc", "found.*", F.monotonically_increasing_id().alias("row")),
        "token-counts",
    )
    added = (
        rows.select("row", F.explode("others").alias("key", "n"))
        .join(pieces.where(F.col("n_texts") < least), "key")
        .groupBy("row")
        .agg(F.sum(F.col("n").cast("long") * F.col("n_pieces")).alias("added"))
    )
    total = F.col("n_shared") + F.coalesce("added", F.lit(0))
    return rows.join(added, "row", "left").select("doc.*", total.alias("n_tokens"))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context window."""
    docs = read_table(spark, folder, "documents")
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(sized, model_bytes(tokenizers), ["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
