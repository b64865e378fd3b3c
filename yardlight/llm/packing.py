"""Pack documents into fixed-length token sequences with little padding.

Token ids are stored as binary values of little-endian uint32, which trainers can memory-map without decoding.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from yardlight.errors import ConfigError
from yardlight.llm.arrays import iter_texts, iter_text_slices
from yardlight.llm.frames import (
    hash_prefix_block,
    ranked,
    unnest_input_columns,
    nest_input_columns,
    written,
)
from yardlight.llm.packing_plan import plan_layouts, iter_layout_slots
from yardlight.llm.tokens import build_encoder, read_tokenizer

CONTEXT_LENGTH = 1024
SLOT_COLUMNS = (
    "length",
    "first_rank",
    "last_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    window: int = CONTEXT_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split the ids into chunks of ``window`` tokens plus a remainder.

    Each chunk has ``doc_id``, ``start``, ``length``, ``ids`` and ``doc_tokens``. A document that fits in the window
    is never split. A null or empty text yields only the EOS token. Every row is treated as a document, even if its
    id is null or duplicated. Other columns are ignored.
    """
    tokenizer_json = read_tokenizer(tokenizer)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or build_encoder(tokenizer_json)
            for row_slice in iter_text_slices(batch["text"]):
                chunks = []
                for row_index, text in enumerate(
                    iter_texts(batch["text"][row_slice]), row_slice.start
                ):
                    token_ids = np.array(encode(text) + [eos_id], "<u4")
                    for start in range(0, len(token_ids), window):
                        chunk = token_ids[start : start + window]
                        chunks.append(
                            (
                                row_index,
                                start,
                                len(chunk),
                                chunk.tobytes(),
                                len(token_ids),
                            )
                        )
                row_indices, *columns = map(pa.array, zip(*chunks, strict=True))
                names = ["doc_id", "start", "length", "ids", "doc_tokens"]
                yield pa.record_batch(
                    [batch["doc_id"].take(row_indices), *columns], names
                )

    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, start long, length long, ids binary, doc_tokens long",
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset``, both contiguous from 0, to the chunks from :func:`chunk_documents`.

    Only the length histogram is collected to the driver. The resulting plan has a few layouts per length, so the
    window bounds the broadcast size. The plan assigns rank ranges to slots, and each chunk is matched to a slot by
    its rank among chunks of the same length. Other columns pass through. The result is deterministic, except for
    the order of chunks with equal ``doc_id`` and ``start``.
    """
    spark = chunks.sparkSession
    shuffle_key = xxhash64("doc_id", "start")
    rows = nest_input_columns(
        written(chunks),
        "doc_id",
        "start",
        "length",
        hash_prefix_block(spark, shuffle_key).alias("block"),
    )
    histogram = np.zeros(window + 1, np.int64)
    for length, count in (
        rows.groupBy(when(col("length").between(1, window), col("length")))
        .count()
        .collect()
    ):
        if length is None:
            raise ConfigError(f"{count} pieces do not have 1 to {window} tokens")
        histogram[length] = count
    plan = pa.Table.from_pylist(
        list(iter_layout_slots(plan_layouts(histogram))),
        pa.schema(dict.fromkeys(SLOT_COLUMNS, "int64")),
    )

    rank_in_slot = col("rank") - col("first_rank")
    assigned_chunks = (
        ranked(
            rows,
            rows.groupBy("length", "block").count(),
            ["length"],
            [shuffle_key, "doc_id", "start"],
        )
        .join(broadcast(spark.createDataFrame(plan)), "length")
        .filter(col("rank").between(col("first_rank"), col("last_rank")))
        .withColumn(
            "sequence_id",
            col("first_sequence")
            + call_function("div", rank_in_slot, col("per_sequence")),
        )
        .withColumn(
            "offset",
            col("first_offset") + rank_in_slot % col("per_sequence") * col("length"),
        )
    )
    return unnest_input_columns(assigned_chunks, "sequence_id", "offset")


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    window: int = CONTEXT_LENGTH,
    eos_id: int = 0,
    pad_id: int = 0,
) -> DataFrame:
    """Return training sequences with ``sequence_id``, ``tokens``, padded ``ids`` and the ordered chunks in ``pieces``.

    A sequence is padded to the window unless its token count is a power of two. Empty input returns no rows.
    """
    assigned_chunks = assign_chunks_to_sequences(
        chunk_documents(docs, tokenizer, window, eos_id), window
    )
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        sort_array(
            collect_list(struct("offset", "length", "doc_id", "start", "ids"))
        ).alias("pieces"),
    )
    token_ids = aggregate(
        "pieces", lit(b""), lambda acc, chunk: concat(acc, chunk["ids"])
    )
    pad_length = (
        when(bit_count("tokens") == 1, 0).otherwise(window - col("tokens")).cast("int")
    )
    padding = substring(lit(pad_id.to_bytes(4, "little") * window), 1, 4 * pad_length)
    return sequences.select(
        "sequence_id",
        "tokens",
        concat(token_ids, padding).alias("ids"),
        transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )
