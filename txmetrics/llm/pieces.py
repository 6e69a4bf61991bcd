"""SentencePiece encoding using a lattice built with joins, and decoding as a Spark expression.

Each distinct word of the corpus is exploded into its substrings, which are joined to the piece
table. The matches form the edges of the word's lattice, and a Viterbi pass selects the best path.

A BPE model has merge ranks instead of probabilities, and summing them does not reproduce its
encoding. A path's cost is therefore the sorted list of the (rank, position) merges that build its
pieces. Costs are combined by union and compared lexicographically. The minimum-cost path applies
the best-ranked merge first, leftmost on ties, which matches the model's behavior.
"""

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import count, pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from txmetrics.llm.expressions import let, sanitize_text
from txmetrics.llm.runtime import STAGE_SPARK_CONF, ship_library, materialize_stage
from txmetrics.llm.words import (
    SLICE_BYTES,
    split_at_boundaries,
    expand_codes,
    make_list_array,
    pack_codes,
    merge_vocabulary,
    iter_text_slices,
    unpack_codes,
)
from txmetrics.operators.joins import null_safe_join
from txmetrics.session import default_settings, get_shuffle_partitions
from txmetrics.sources.scratch import release, new_scratch_path

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"
# The piece table is broadcast, so larger models are rejected.
MAX_PIECES = 1_000_000
# The Viterbi pass is quadratic in word length, so longer words use the SentencePiece library.
MAX_LATTICE_CHARS = 256

# A path is a sorted list of integers, each with a position in its lowest base-MAX_LATTICE_CHARS
# digit. Merges sort first and pieces start at this offset, so a path with an extra merge costs less.
_PIECE_ID_OFFSET = MAX_PIECES * MAX_LATTICE_CHARS
_BLOCK_SCHEMA = (
    "block long, codes binary, first_code int, new_words array<string>, "
    "long_words array<struct<code: int, ids: array<int>>>"
)


class PieceModel:
    """A SentencePiece BPE model with byte fallback and no text normalization."""

    def __init__(self, model_file: str) -> None:
        self.proto = Path(model_file).read_bytes()
        model = SentencePieceProcessor(model_proto=self.proto)
        self.first_byte_id = model.piece_to_id("<0x00>")
        probe = " ﬁ  Á\n"
        if (
            len(model) > MAX_PIECES
            or not model.is_byte(self.first_byte_id)
            or model.normalize(probe) != f" {probe}".replace(" ", SPACE_MARK)
            or any(model.get_score(piece_id) % 1 for piece_id in range(len(model)))
        ):
            raise ValueError(
                "expected a byte-pair model with byte fallback and no normalization"
            )

        self.surfaces = [b""] * len(model)
        self.ids: dict[str, int] = {}
        for piece_id in range(len(model)):
            if model.is_byte(piece_id):
                self.surfaces[piece_id] = bytes([piece_id - self.first_byte_id])
            elif model.is_unknown(piece_id):
                self.surfaces[piece_id] = model.decode([piece_id]).encode()
            elif not model.is_control(piece_id):
                text = model.id_to_piece(piece_id).replace(SPACE_MARK, " ")
                self.surfaces[piece_id], self.ids[text] = text.encode(), piece_id
        scores = [-model.get_score(piece_id) for piece_id in self.ids.values()]
        ranks = np.unique(scores, return_inverse=True)[1].tolist()
        self._ranks = dict(zip(self.ids, ranks, strict=True))

    def table(self, spark: SparkSession) -> DataFrame:
        """Build a lookup table from each `piece` to its `path`: its BPE merges, then its id."""
        paths = [
            [*self._merges(piece), _PIECE_ID_OFFSET + piece_id * MAX_LATTICE_CHARS]
            for piece, piece_id in self.ids.items()
        ]
        columns = {
            "piece": list(self.ids),
            "path": pa.array(paths, pa.list_(pa.int32())),
        }
        return spark.createDataFrame(pa.table(columns))

    def safe_cuts(self) -> np.ndarray:
        """Return a word boundary mask: the byte pairs between characters that no piece spans."""
        may_cut = np.ones((256, 256), bool)
        may_cut[:, 0x80:0xC0] = False
        for pair in {pair for piece in self.ids for pair in pairwise(piece.encode())}:
            may_cut[pair] = False
        return may_cut

    def _merges(self, piece: str) -> list[int]:
        """Return the merges that build `piece`, each with rank and position packed in one integer.

        Ranks are made non-decreasing, since a merge cannot be applied before an earlier one.
        """
        boundaries = list(range(len(piece) + 1))
        merges = []
        rank = 0
        while len(boundaries) > 2:
            best_rank, i = min(
                (self._ranks.get(piece[boundaries[i] : boundaries[i + 2]], math.inf), i)
                for i in range(len(boundaries) - 2)
            )
            if best_rank == math.inf:
                raise ValueError(f"no merges build the piece {piece!r}")
            rank = max(rank, best_rank)
            merges.append(rank * MAX_LATTICE_CHARS + boundaries[i])
            del boundaries[i + 1]
        return merges


def encode_words(words_df: DataFrame, model: PieceModel) -> DataFrame:
    """Return the token `ids` of each distinct `word` of at most `MAX_LATTICE_CHARS` code points.

    Words are shuffled once, then their edges are generated and aggregated within each partition.
    Partitions are kept small because each word expands to dozens of edges.
    """
    word = F.col("word")
    start = F.col("start")
    length = F.col("length")
    max_length = F.least(F.lit(max(map(len, model.ids))), F.length(word) - start)
    substrings_df = (
        words_df.select("word")
        .distinct()
        .repartition(4 * get_shuffle_partitions(words_df.sparkSession), "word")
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.length(word) - 1)))
        .withColumn("length", F.explode(F.sequence(F.lit(1), max_length)))
        .withColumn("piece", word.substr(start + 1, length))
    )
    edges_df = substrings_df.join(
        F.broadcast(model.table(words_df.sparkSession)), "piece", "left"
    )
    path = F.coalesce(
        "path", F.lit([_PIECE_ID_OFFSET + model.first_byte_id * MAX_LATTICE_CHARS])
    )
    edge = F.struct((start + length).alias("end"), "start", path.alias("path"))
    lattices = edges_df.filter(F.col("path").isNotNull() | (length == 1)).groupBy(
        "word"
    )
    best_path = let(F.sort_array(F.collect_list(edge)), _viterbi_path)
    return lattices.agg(_path_to_ids(best_path, word, model.first_byte_id).alias("ids"))


def encode_pieces(
    docs_df: DataFrame,
    model: PieceModel,
    keep_cols: Sequence[str] = ("doc_id",),
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Tokenize each text, returning `keep_cols` and the same `ids` as the SentencePiece library.

    A null or empty text has no ids, and duplicate rows are preserved.

    Texts are never shuffled. They are stored in blocks of about `block_bytes`, each encoded with
    its own word dictionary. Only the dictionaries are shuffled for tokenization and joined back.
    """
    spark = docs_df.sparkSession
    ship_library(spark)
    keep_cols = [name for name in keep_cols if name != "ids"]
    text = F.replace(sanitize_text(), F.lit(SPACE_MARK), F.lit(" "))
    prefixed = F.when(F.col("text") != "", F.concat(F.lit(" "), text)).otherwise("")
    texts_df = docs_df.select(
        F.struct(*keep_cols).alias("kept"), prefixed.alias("text")
    )
    encode_blocks = partial(
        _dictionary_encode_blocks, model.proto, model.safe_cuts(), block_bytes
    )
    blocks_df = _write_bucketed_by_block(
        texts_df.mapInArrow(
            encode_blocks, _build_output_schema(texts_df, _BLOCK_SCHEMA)
        )
    )

    entries_df = (
        blocks_df.select(
            "block", "first_code", F.posexplode("new_words").alias("place", "word")
        )
        .filter(F.col("word").isNotNull())
        .select("block", (F.col("first_code") + F.col("place")).alias("code"), "word")
    )
    encoded_df = materialize_stage(encode_words(entries_df, model), "word-pieces")
    short_words_df = null_safe_join(entries_df, encoded_df, ["word"], "inner").drop(
        "word"
    )
    long_words_df = blocks_df.select("block", F.inline("long_words"))
    dictionaries_df = materialize_stage(
        short_words_df.union(long_words_df), "block-pieces"
    )
    release(encoded_df)
    return (
        blocks_df.select("block", "kept", "codes")
        .groupBy("block")
        .cogroup(dictionaries_df.groupBy("block"))
        .applyInArrow(
            _expand_block_codes, _build_output_schema(blocks_df, "ids array<int>")
        )
        .select("kept.*", "ids")
    )


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """Decode `ids` to text, skipping control and out-of-range ids. Null input returns null.

    The result is the original text, except that any literal `SPACE_MARK` becomes a space. Invalid
    UTF-8 bytes become the replacement character.
    """
    # Pieces can be single bytes, so concatenate them as Latin-1 (one character per byte).
    serialized_vocab = SPACE_MARK.join(
        surface.decode("latin-1") for surface in model.surfaces
    )
    surfaces = F.split(F.lit(serialized_vocab), SPACE_MARK)
    joined = F.array_join(
        F.transform(ids, lambda piece_id: F.get(surfaces, piece_id)), ""
    )
    return let(
        F.make_valid_utf8(F.encode(joined, "ISO-8859-1").cast("string")),
        lambda text: F.when(text.startswith(" "), F.substr(text, F.lit(2))).otherwise(
            text
        ),
    )


def _byte_fallback_ids(char: Column, first_byte_id: int) -> Column:
    """Return the ids of the one to four UTF-8 bytes of an out-of-vocabulary character."""
    hex_digits = F.rpad(F.hex(char), 8, "0")
    values = [
        F.conv(hex_digits.substr(pos, 2), 16, 10).cast("int") for pos in (1, 3, 5, 7)
    ]
    return F.slice(
        F.array(*[value + first_byte_id for value in values]), 1, F.octet_length(char)
    )


def _viterbi_path(edges: Column) -> Column:
    """Run Viterbi over edges sorted by end offset, tracking the best path to each position."""

    def append_best_path(best_paths: Column, incoming: Column) -> Column:
        def extend_path(edge: Column) -> Column:
            shifted = F.transform(edge["path"], lambda entry: entry + edge["start"])
            return F.sort_array(F.concat(best_paths[edge["start"]], shifted))

        return F.concat(
            best_paths, F.array(F.array_min(F.transform(incoming, extend_path)))
        )

    def group_by_end(ends: Column) -> Column:
        def get_incoming_edges(end: Column) -> Column:
            start, stop = (
                F.array_position(ends, pos).cast("int") for pos in (end, end + 1)
            )
            return F.slice(
                edges, start, F.when(stop > 0, stop - start).otherwise(F.size(edges))
            )

        return F.transform(
            F.sequence(F.lit(1), F.element_at(ends, -1)), get_incoming_edges
        )

    initial_paths = F.array(F.array()).cast("array<array<int>>")
    return F.element_at(
        F.aggregate(let(edges["end"], group_by_end), initial_paths, append_best_path),
        -1,
    )


def _path_to_ids(path: Column, word: Column, first_byte_id: int) -> Column:
    """Return the piece ids of a path, ordered by position in the word."""

    def to_sort_key(entry: Column) -> Column:
        piece_id = F.floor((entry - _PIECE_ID_OFFSET) / MAX_LATTICE_CHARS).cast("int")
        return entry % MAX_LATTICE_CHARS * MAX_PIECES + piece_id

    def to_ids(sort_key: Column) -> Column:
        piece_id = sort_key % MAX_PIECES
        position = F.floor(sort_key / MAX_PIECES).cast("int")
        fallback_ids = _byte_fallback_ids(
            word.substr(position + 1, F.lit(1)), first_byte_id
        )
        return F.when(piece_id == first_byte_id, fallback_ids).otherwise(
            F.array(piece_id)
        )

    sort_keys = F.transform(
        F.filter(path, lambda entry: entry >= _PIECE_ID_OFFSET), to_sort_key
    )
    return F.flatten(F.transform(F.sort_array(sort_keys), to_ids))


def _build_output_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([df.schema["kept"], *StructType.fromDDL(columns_ddl)])


def _dictionary_encode_blocks(
    proto: bytes,
    may_cut: np.ndarray,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode texts by block. Each slice's first row lists its new dictionary words."""
    block_ids = count(TaskContext.get().partitionId() << 32)
    used_bytes = block_bytes
    for batch in batches:
        for start, texts in iter_text_slices(
            batch["text"], min(block_bytes, SLICE_BYTES)
        ):
            if used_bytes >= block_bytes:
                block_id = next(block_ids)
                used_bytes = 0
                dictionary = pa.array([], pa.string())
            words = split_at_boundaries(texts, may_cut)
            # Assign smaller codes to frequent words so they pack into fewer bytes.
            order = np.argsort(-np.bincount(words.codes), kind="stable")
            block_codes, new_words = merge_vocabulary(
                dictionary, words.vocabulary.cast(pa.string()).take(order)
            )

            is_long = pc.utf8_length(new_words).to_numpy() > MAX_LATTICE_CHARS
            long_indices = np.flatnonzero(is_long).astype(np.int32)
            long_ids = _encode_long_words(
                proto, new_words.take(long_indices).to_pylist()
            )
            long_words = pa.StructArray.from_arrays(
                [long_indices + len(dictionary), long_ids], ["code", "ids"]
            )
            unit_offsets = np.sign(np.arange(len(texts) + 1))
            yield pa.record_batch(
                {
                    "kept": batch["kept"].slice(start, len(texts)),
                    "block": np.full(len(texts), block_id),
                    "codes": pack_codes(
                        words.bounds, block_codes[np.argsort(order)][words.codes]
                    ),
                    "first_code": np.full(len(texts), len(dictionary), np.int32),
                    "new_words": make_list_array(
                        unit_offsets * len(new_words),
                        pc.if_else(is_long, None, new_words),
                    ),
                    "long_words": make_list_array(
                        unit_offsets * len(long_indices), long_words
                    ),
                }
            )
            dictionary = pa.concat_arrays([dictionary, new_words])
            used_bytes = used_bytes + texts.nbytes


def _encode_long_words(proto: bytes, words: list[str]) -> pa.ListArray:
    """Encode words with SentencePiece. A NUL separates each word from the space it prepends."""
    ids = [_load_processor(proto).encode(f"\0{word}")[2:] for word in words]
    return pa.array(ids, pa.list_(pa.int32()))


@lru_cache(maxsize=1)
def _load_processor(proto: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=proto)


def _write_bucketed_by_block(df: DataFrame) -> DataFrame:
    """Write to shared scratch storage, bucketed so that grouping by block needs no shuffle.

    Spark only tracks bucketing for catalog tables, so one is created and immediately dropped.
    """
    spark = df.sparkSession
    table_name = f"word_blocks_{uuid4().hex}"
    with default_settings(spark, STAGE_SPARK_CONF):
        writer = df.write.format("parquet").bucketBy(
            get_shuffle_partitions(spark), "block"
        )
        writer.option("parquet.enable.dictionary", False).saveAsTable(
            table_name, path=new_scratch_path(spark, "word-blocks")
        )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def _expand_block_codes(block: pa.Table, dictionary: pa.Table) -> pa.Table:
    """Replace each word code in a block with that word's token ids."""
    ids_by_code = dictionary.sort_by("code")["ids"].combine_chunks()
    id_chunks = [
        expand_codes(unpack_codes(batch["codes"]), ids_by_code)
        for batch in block.to_batches(256)
    ]
    return pa.table({"kept": block["kept"], "ids": pa.chunked_array(id_chunks)})
