"""Working tables and row numbering shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.session import work_dir


def documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read one table of the corpus."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table that several later steps read to the cluster's shared folder, and read it back.

    Like a checkpoint it cuts the lineage and survives lost executors; as Parquet it stays small
    and later steps read only the columns they need.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added as long as the table has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def hashed_share(key: str, rows: int | Column, wanted: int) -> Column:
    """True for a share of the keys, by their hash, that holds ``wanted`` of ``rows`` rows several times over.

    An ordered limit gathers that many rows from every task; this filter keeps their sum bounded.
    """
    share = F.least(F.lit(1.0), F.lit(4.0 * wanted) / F.greatest(F.lit(rows), F.lit(1)))
    return F.pmod(F.xxhash64(key, F.lit("share")), F.lit(1 << 40)) < share * (1 << 40)


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = 1000, most_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into pieces of few rows and bytes, so that memory stays bounded.

    Only a single row may be larger than ``most_bytes``.
    """
    for batch in batches:
        waiting = [batch.slice(start, rows) for start in reversed(range(0, batch.num_rows, rows))]
        while waiting:
            part = waiting.pop()
            if part.num_rows > 1 and part.nbytes > most_bytes:
                half = part.num_rows // 2
                waiting += [part.slice(half), part.slice(0, half)]
            else:
                yield part


class WordCache(dict):
    """What a worker has found out about words, in about ``most_bytes`` at most.

    When it is full, it forgets all but the words that returned in the last slice of texts. Long
    words seldom return, so they are only held for the slice they occur in.
    """

    LONGEST = 64
    # An upper bound for strings with up to 4 bytes a letter and a value that grows like the word.
    ENTRY_BYTES, LETTER_BYTES = 200, 8

    def __init__(self, always: dict | None = None, most_bytes: int = 80 << 20):
        super().__init__(always or {})
        self.always, self.most_bytes, self.held = dict(self), most_bytes, 0

    def size_of(self, lengths: list[int]) -> int:
        return len(lengths) * self.ENTRY_BYTES + sum(lengths) * self.LETTER_BYTES

    def settle(self, seen: Iterable, new: Collection) -> None:
        """Call at the end of a slice with its words and those that were added for it, each once."""
        lengths = list(map(len, new))
        if max(lengths, default=0) > self.LONGEST:
            for word in [w for w in new if len(w) > self.LONGEST]:
                del self[word]
            lengths = [n for n in lengths if n <= self.LONGEST]
        self.held += self.size_of(lengths)
        if self.held > self.most_bytes:
            kept = {w: self[w] for w in set(seen).difference(new)}
            self.held = self.size_of(list(map(len, kept)))
            if self.held > self.most_bytes / 2:
                kept, self.held = {}, 0
            self.clear()
            self.update(self.always | kept)


def number_rows(df: DataFrame, groups: list[str], order: list[str], out: str, blocks: int = 512) -> DataFrame:
    """Number the rows of each group from 0 without gaps, and without one task per group.

    Rows are spread over ``blocks`` by a hash of the ``order`` columns, numbered within their
    block, and moved up by the number of rows in the group's earlier blocks. Rows that are equal
    in the order columns get neighbouring numbers. ``df`` is read twice.
    """
    in_block, row, at, start = (unused(df, name) for name in ("_block", "_row", "_at", "_start"))
    keys = {g: unused(df, f"_group_{g}") for g in groups}
    block = F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int")
    counts = df.select(*[F.col(g).alias(k) for g, k in keys.items()], block.alias(at)).groupBy(*keys.values(), at).agg(
        F.count("*").alias("_rows"))
    before = Window.partitionBy(*keys.values()).orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*keys.values(), at, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias(start))
    own = Window.partitionBy(*groups, in_block).orderBy(*order)
    rows = df.withColumn(in_block, block).withColumn(row, F.row_number().over(own) - 1)
    same = F.col(in_block) == F.col(at)
    for g, k in keys.items():
        same = same & F.col(g).eqNullSafe(F.col(k))
    return rows.join(starts, same).select(*df.columns, (F.col(start) + F.col(row)).cast("long").alias(out))


def add_from_text(df: DataFrame, text: str, out: str, kind: str, make: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """Add column ``out``, which ``make`` computes from the UTF-8 bytes of the texts, slice by slice.

    All other columns stay as they are; a column that is already called ``out`` is replaced.
    """
    df = df.drop(out)
    place = df.columns.index(text)
    fields = [*df.schema.fields, T.StructField(out, T._parse_datatype_string(kind))]

    def add(batches):
        for batch in in_slices(batches):
            column = make(batch.column(place).cast(pa.binary()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, out])

    return df.mapInArrow(add, T.StructType(fields))
