"""Many text searches over many documents, block by block.

Documents are dealt into blocks by a hash of their id, and every block meets all searches within one task.  What
leaves a block is a result (a count, the best few documents, the places of a phrase), never the list of documents that
hold a term.  The data moved is therefore the texts once, and one small row for each search and block.  A very
large set of searches is dealt into parts as well, each of which meets the blocks on its own.

The functions that run in the tasks are built here and shipped by value, so executors need no installed package.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Documents in a block, and different searches that meet it at once.
BLOCK_DOCUMENTS = 1 << 14
PART_SEARCHES = 1 << 16


def in_blocks(searches: DataFrame, texts: DataFrame, evaluate, ddl: str) -> DataFrame:
    """Rows of ``evaluate(searches, texts)`` for every part of ``searches(qterms, ...)`` and block of ``texts(id, ...)``."""
    parts = -(-searches.count() // PART_SEARCHES) or 1
    blocks = -(-texts.count() // BLOCK_DOCUMENTS) or 1

    def dealt(rows: DataFrame, key: str, name: str, count: int, other: str, copies: int):
        own = F.pmod(F.xxhash64(key), F.lit(count)).cast("int")
        return rows.withColumn(name, own).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).groupBy("part", "block")

    return (dealt(searches, "qterms", "part", parts, "block", blocks)
            .cogroup(dealt(texts, "id", "block", blocks, "part", parts)).applyInArrow(evaluate, ddl))


def _index():
    """Function giving the terms of each search as numbers, and of each number the documents and its occurrences there."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    def index(searches, words):
        asked = pc.list_flatten(searches["qterms"])
        known = asked.unique()
        ends = np.cumsum(pc.list_value_length(searches["qterms"]).to_numpy())
        sets = np.split(pc.index_in(asked, value_set=known).to_numpy(), ends[:-1])
        term = pc.fill_null(pc.index_in(pc.list_flatten(words), value_set=known), -1).to_numpy().astype("int64")
        doc = np.repeat(np.arange(len(words)), pc.list_value_length(words).to_numpy())
        held, times = np.unique((term * len(words) + doc)[term >= 0], return_counts=True)
        starts = np.searchsorted(held, np.arange(len(known) + 1) * len(words))
        return sets, starts, held % max(len(words), 1), times
    return index


def count_hits():
    """Evaluates ``texts(words)``: how many documents hold any and all terms of a search."""
    index = _index()

    def evaluate(searches, texts):
        import numpy as np
        import pyarrow as pa

        sets, starts, docs, _ = index(searches, texts["words"])
        hits = np.zeros((2, len(sets)), "int64")
        for number, terms in enumerate(sets[:searches.num_rows]):
            held = np.zeros(texts.num_rows, "int32")
            for term in terms:
                held[docs[starts[term]:starts[term + 1]]] += 1
            hits[:, number] = np.count_nonzero(held), np.count_nonzero(held == len(terms))
        return pa.table({"qterms": searches["qterms"], "hits_any": hits[0, :searches.num_rows], "hits_all": hits[1, :searches.num_rows]})
    return evaluate


def best_documents(k: int, average: float, k1: float, b: float):
    """Evaluates ``searches(qterms, idf)`` over ``texts(id, words)``: the best ``k`` documents of each by Okapi BM25."""
    index = _index()

    def evaluate(searches, texts):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        texts = texts.sort_by("id")  # of equal scores the smaller id is better
        sets, starts, docs, times = index(searches, texts["words"])
        idf = np.split(pc.list_flatten(searches["idf"]).to_numpy(), np.cumsum([len(terms) for terms in sets])[:-1])
        lengths = pc.list_value_length(texts["words"]).to_numpy()
        norms = k1 * ((1 - b) + b * lengths / average)
        rows, found, scores = [], [], []
        for number, (terms, weights) in enumerate(zip(sets, idf)):
            score = np.zeros(texts.num_rows)
            for term, weight in zip(terms, weights):
                own = slice(starts[term], starts[term + 1])
                score[docs[own]] += weight * times[own] * (k1 + 1) / (times[own] + norms[docs[own]])
            best = np.flatnonzero(score)
            if len(best) > k:
                best = best[score[best] >= np.partition(score[best], -k)[-k]]
                best = best[np.argsort(-score[best], kind="stable")[:k]]
            rows.append(np.full(len(best), number))
            found.append(best)
            scores.append(score[best])
        rows, found, scores = [np.concatenate([np.zeros(0, kind), *part]) for part, kind in ((rows, "int64"), (found, "int64"), (scores, "float64"))]
        return pa.table({"qterms": searches["qterms"].take(pa.array(rows)), "id": texts["id"].take(pa.array(found)), "score": scores})
    return evaluate


def find_phrases(fields: tuple[str, ...]):
    """Evaluates ``searches(qterms, phrase, searches)``: documents holding the terms side by side, and how often in each field."""
    def evaluate(searches, texts):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        asked = pc.list_flatten(searches["qterms"])
        known = asked.unique()
        ends = np.cumsum(pc.list_value_length(searches["qterms"]).to_numpy())
        phrases = np.split(pc.index_in(asked, value_set=known).to_numpy(), ends[:-1])[:searches.num_rows]
        placed = []
        for field in fields:
            term = pc.fill_null(pc.index_in(pc.list_flatten(texts[field]), value_set=known), -1).to_numpy()
            doc = np.repeat(np.arange(texts.num_rows), pc.list_value_length(texts[field]).to_numpy())
            order = np.argsort(term, kind="stable")
            placed.append((term, doc, order, np.searchsorted(term[order], np.arange(len(known) + 1))))
        rows, found, hits = [np.zeros(0, "int64")], [np.zeros(0, "int64")], [np.zeros((len(fields), 0), "int64")]
        for number, phrase in enumerate(phrases):
            counts = np.zeros((len(fields), texts.num_rows), "int64")
            for field, (term, doc, order, starts) in enumerate(placed):
                at = order[starts[phrase[0]]:starts[phrase[0] + 1]]
                at = at[at + len(phrase) <= len(term)]
                at = at[doc[at] == doc[at + len(phrase) - 1]]
                for place, word in enumerate(phrase[1:], 1):
                    at = at[term[at + place] == word]
                counts[field] = np.bincount(doc[at], minlength=texts.num_rows)
            held = np.flatnonzero(counts.any(axis=0))
            rows.append(np.full(len(held), number))
            found.append(held)
            hits.append(counts[:, held])
        row, hits = pa.array(np.concatenate(rows)), np.concatenate(hits, axis=1)
        return pa.table({"phrase": searches["phrase"].take(row), "id": texts["id"].take(pa.array(np.concatenate(found))),
                         "searches": searches["searches"].take(row), **{f"{field}_hits": hits[i] for i, field in enumerate(fields)}})
    return evaluate
