"""Terms of whole records, counted and weighed inside each record's own row.

A record's words stay together in one row, so its term counts and the length
of its vector need no table of ``(key, term)`` groups: nothing is shuffled,
sorted or spilled per term. Only per-term totals meet across tasks. A task
handles a bounded number of words at once (or one record).

Words are found by Spark; each Arrow batch of them is then joined to pairs,
looked up and counted with NumPy. A record's terms come out in term order, so
equal texts have equal weights to the last bit.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import tokens
from .interim import materialize

# Words are counted in Python workers; ship this module's code with it so
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Words handled at once, about.
WORDS = 500_000
#: Keys of records in several runs are broadcast up to this number.
FEW = 100_000


def record_words(df: DataFrame, key: str, text_col: str, unique_keys: bool = False) -> DataFrame:
    """``(key, words)``: one row per key. An empty word ends each text, so that
    no pair of neighbours spans two texts. Texts of repeated keys are put together."""
    rows = df.select(key, F.concat(tokens(F.col(text_col)), F.array(F.lit(""))).alias("words"))
    if unique_keys or df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty():
        return rows
    return rows.groupBy(key).agg(F.flatten(F.collect_list("words")).alias("words"))


def _parts(batches):
    """Runs of rows of about ``WORDS`` words, as tables of key and words."""
    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch["words"]).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + WORDS, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def _terms(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
    """The row and the text of every word and pair of neighbouring words."""
    words = batch["words"].flatten()
    row = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["words"]).to_numpy(zero_copy_only=False))
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    first = np.flatnonzero(real[:-1] & real[1:])
    pairs = pc.binary_join_element_wise(words.take(pa.array(first)), words.take(pa.array(first + 1)), " ")
    return np.concatenate([row[real], row[first]]), pa.concat_arrays([words.filter(pa.array(real)), pairs])


def _counted(row: np.ndarray, term: np.ndarray, n_terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct (row, term) and its count, by row and then term."""
    cells, count = np.unique(row * max(n_terms, 1) + term, return_counts=True)
    return cells // max(n_terms, 1), cells % max(n_terms, 1), count


def _counted_terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    row, text = _terms(batch)
    coded = text.dictionary_encode()
    return *_counted(row, coded.indices.to_numpy().astype(np.int64), len(coded.dictionary)), coded.dictionary


def counts_by_record(words: DataFrame, key: str) -> DataFrame:
    """``(key, term, count)`` of every term of every record."""
    def count(batches):
        for part in _parts(batches):
            row, term, n, texts = _counted_terms(part)
            yield pa.RecordBatch.from_arrays([part[key].take(pa.array(row)), texts.take(pa.array(term)), pa.array(n, pa.int64())], [key, "term", "count"])

    return words.mapInArrow(count, f"{_field(words, key)}, term string, count long")


def term_totals(words: DataFrame) -> DataFrame:
    """``(term, cf, df)``: total occurrences and records containing the term."""
    def total(batches):
        for part in _parts(batches):
            _, term, n, texts = _counted_terms(part)
            cf, df = (np.bincount(term, weights, len(texts)).astype(np.int64) for weights in (n, None))
            yield pa.RecordBatch.from_arrays([texts, pa.array(cf), pa.array(df)], ["term", "cf", "df"])

    parts = words.select("words").mapInArrow(total, "term string, cf long, df long")
    return parts.groupBy("term").agg(F.sum("cf").alias("cf"), F.sum("df").alias("df"))


def _weigher(words: DataFrame, vocabulary: DataFrame):
    """A function for tasks that gives, for each run of rows: the run, the row, term (its place in the
    vocabulary, in term order) and count of every posting, their weights, and the length of each row's vector.
    Also the broadcast texts, ids and weights of the vocabulary."""
    known = vocabulary.select("term", F.col("term_id").cast("int"), "idf").orderBy("term").toPandas()
    shared = words.sparkSession.sparkContext.broadcast((known["term"].tolist(), known["term_id"].to_numpy(dtype=np.int32), known["idf"].to_numpy(dtype=np.float64)))

    def weigh(batches):
        texts, idf = pa.array(shared.value[0], pa.string()), shared.value[2]
        for part in _parts(batches):
            row, text = _terms(part)
            term = pc.index_in(text, value_set=texts)
            held = term.is_valid().to_numpy(zero_copy_only=False)
            row, term, n = _counted(row[held], term.drop_null().to_numpy().astype(np.int64), len(texts))
            weight = n * idf[term]
            yield part, row, term, n, weight, np.sqrt(np.bincount(row, weight * weight, len(part)))

    return weigh, shared


def unit_vectors(words: DataFrame, vocabulary: DataFrame, key: str) -> DataFrame:
    """Unit-length TF-IDF postings ``(key, term, weight)`` under a capped vocabulary,
    each record's together and in term order. Records without a term of it have none."""
    weigh, shared = _weigher(words, vocabulary)

    def postings(batches):
        texts = pa.array(shared.value[0], pa.string())
        for part, row, term, _, weight, length in weigh(batches):
            yield pa.RecordBatch.from_arrays([part[key].take(pa.array(row)), texts.take(pa.array(term)), pa.array(weight / length[row])], [key, "term", "weight"])

    return words.mapInArrow(postings, f"{_field(words, key)}, term string, weight double")


def counted_vectors(words: DataFrame, vocabulary: DataFrame, key: str) -> DataFrame:
    """What ``unit_vectors`` gives, in one short row per record: ``(key, length, ids, counts)``.

    A weight is ``count * idf / length``, so small whole numbers and one length
    stand for all weights of a record.
    """
    weigh, shared = _weigher(words, vocabulary)

    def pack(batches):
        for part, row, term, n, _, length in weigh(batches):
            has, ends = _ends(row, len(part))
            lists = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (shared.value[1][term], n)]
            yield pa.RecordBatch.from_arrays([part[key].take(pa.array(has)), pa.array(length[has]), *lists], [key, "length", "ids", "counts"])

    return words.mapInArrow(pack, f"{_field(words, key)}, length double, ids array<int>, counts array<int>")


def _ends(row: np.ndarray, n_rows: int) -> tuple[np.ndarray, pa.Array]:
    """The rows that have elements, and where the elements of each start and end; ``row`` rises."""
    sizes = np.bincount(row, minlength=n_rows)
    has = np.flatnonzero(sizes)
    return has, pa.array(np.concatenate([[0], np.cumsum(sizes[has])]), pa.int32())


def postings_of(vectors: DataFrame, vocabulary: DataFrame, key: str) -> DataFrame:
    """The postings ``(key, term, weight)`` that ``counted_vectors`` stand for."""
    terms = F.broadcast(vocabulary.select("term", F.col("term_id").cast("int").alias("ids"), "idf"))
    each = vectors.select(key, "length", F.inline(F.arrays_zip("ids", "counts")))
    return each.join(terms, "ids").select(key, "term", (F.col("counts") * F.col("idf") / F.col("length")).alias("weight"))


def packed_vectors(vectors: DataFrame, vocabulary: DataFrame, key: str) -> DataFrame:
    """``(key, us, ws)``, as ``packed_records`` gives it, from ``counted_vectors``: nothing is joined or
    written. Only terms of ``vocabulary`` are kept, which may be a part of the one that records were weighed by."""
    known = vocabulary.select(F.col("term_id").cast("long"), "idf").orderBy("term_id").toPandas()
    shared = vectors.sparkSession.sparkContext.broadcast((known["term_id"].to_numpy(dtype=np.int64), known["idf"].to_numpy(dtype=np.float64)))

    def pack(batches):
        known, idf = shared.value
        for batch in batches if len(known) else ():
            row = np.repeat(np.arange(len(batch)), batch["ids"].value_lengths().to_numpy(zero_copy_only=False))
            ids = batch["ids"].flatten().to_numpy()
            place = np.minimum(np.searchsorted(known, ids), len(known) - 1)
            held = known[place] == ids
            row, place = row[held], place[held]
            weight = batch["counts"].flatten().to_numpy()[held] * idf[place] / batch["length"].to_numpy()[row]
            has, ends = _ends(row, len(batch))
            lists = [pa.ListArray.from_arrays(ends, pa.array(v)) for v in (known[place], weight)]
            yield pa.RecordBatch.from_arrays([batch[key].take(pa.array(has)), *lists], [key, "us", "ws"])

    return vectors.select(key, "length", "ids", "counts").mapInArrow(pack, f"{_field(vectors, key)}, us array<long>, ws array<double>")


def _field(df: DataFrame, name: str) -> str:
    return f"{name} {df.schema[name].dataType.simpleString()}"


def packed_records(postings: DataFrame, vocabulary: DataFrame, key: str) -> DataFrame:
    """``(key, us, ws)``: one row per record with the ids and weights of its terms.

    A record's postings mostly lie together, so each task packs the runs it
    meets. Only records met in more than one run are brought together.
    """
    def pack(batches):
        rest = None
        for batch in batches:
            batch = batch if rest is None else pa.concat_batches([rest, batch])
            if len(batch):
                last = ([0, *pc.run_end_encode(batch[key]).run_ends.to_pylist()])[-2]
                rest = batch.slice(last)
                if last:
                    yield packed(batch.slice(0, last))
        if rest is not None:
            yield packed(rest)

    def packed(batch: pa.RecordBatch) -> pa.RecordBatch:
        runs = pc.run_end_encode(batch[key])
        ends = pa.array(np.concatenate([[0], runs.run_ends.to_numpy()]), pa.int32())
        return pa.RecordBatch.from_arrays([runs.values, *(pa.ListArray.from_arrays(ends, pa.concat_arrays([batch[c]])) for c in ("term_id", "weight"))], [key, "us", "ws"])

    ids = F.broadcast(vocabulary.select("term", F.col("term_id").cast("long")))
    runs = materialize(postings.join(ids, "term").select(key, "term_id", "weight").mapInArrow(pack, f"{_field(postings, key)}, us array<long>, ws array<double>"))
    parted = materialize(runs.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key))
    n_parted = parted.count()
    if not n_parted:
        return runs
    parted = F.broadcast(parted) if n_parted <= FEW else parted
    joined = runs.join(parted, key, "left_semi").groupBy(key).agg(*[F.flatten(F.collect_list(c)).alias(c) for c in ("us", "ws")])
    return materialize(runs.join(parted, key, "left_anti").unionByName(joined))
