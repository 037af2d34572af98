"""Links within groups of rows: dealing a group to tasks and searching it for connected members."""

from __future__ import annotations

from collections.abc import Callable, Generator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_block_pairs(members: DataFrame, limit: int) -> DataFrame:
    """Deal each family's members so that every two of them meet in some task.

    ``members`` has ``family``, ``node`` and ``size``.  A family whose sizes add
    up to more than two times ``limit`` is cut into blocks, and each two blocks
    meet in a task of their own.  Returns ``family``, ``node``, ``low`` and
    ``high``; rows equal in all but ``node`` belong together.
    """
    blocks = members.groupBy(F.col("family").alias("_family")).agg(F.ceil(F.sum("size") / limit).alias("n_blocks"))
    return (members.join(blocks, F.col("family") == F.col("_family"))
            .withColumn("block", F.expr("IF(n_blocks > 2, pmod(xxhash64(node), n_blocks), 0)"))
            .withColumn("other", F.explode(F.expr("IF(n_blocks > 2, sequence(0, n_blocks - 1), array(1L))")))
            .where("block != other")
            .select("family", "node", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))


# Pairs that a search asks about at once, at most, unless one member has more others to be compared with.
_PAIRS = 1_000_000


def spanning_search(n: int, pairs: int = _PAIRS) -> Generator[tuple[np.ndarray, np.ndarray], np.ndarray, list[tuple[int, int]]]:
    """Look for links that join all of 0 to n - 1 that chains of near ones join.

    Asks which numbers of one array are near those of another, by yielding both,
    and returns the links.  A number leaves the search as soon as it is reached,
    so a group of n copies gives n - 1 links after about one look at each.  While
    nothing is found, ever more numbers are asked about together, up to ``pairs`` pairs.
    """
    links = []
    open_, queue, wide = np.arange(n), np.empty(0, dtype=np.int64), 1
    while len(open_) > (not len(queue)):
        wide = max(1, min(wide, pairs // len(open_)))
        if len(queue):
            nodes, queue = queue[:wide], queue[wide:]
            found = (yield np.repeat(nodes, len(open_)), np.tile(open_, len(nodes))).reshape(len(nodes), -1)
            reached, by = found.any(axis=0), nodes[found.argmax(axis=0)]
        else:
            nodes = open_[:wide]
            row, column = np.nonzero(np.arange(len(open_)) > np.arange(len(nodes))[:, None])
            found = yield open_[row], open_[column]
            # Those before the first that is near another are near none.
            first = row[found.argmax()] if found.any() else len(nodes) - 1
            reached, by = np.zeros(len(open_), dtype=bool), np.full(len(open_), open_[first])
            reached[column[found & (row == first)]] = True
            reached, by, open_ = reached[first + 1:], by[first + 1:], open_[first + 1:]
        wide = max(1, wide // 4) if reached.any() else 2 * wide
        links += zip(by[reached].tolist(), open_[reached].tolist())
        queue = np.concatenate([queue, open_[reached]])
        open_ = open_[~reached]
    return links


def spanning_links_together(starts: np.ndarray, n: int, near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Links within several groups, the rows from each of ``starts`` up to the next, as an array of two columns.

    All groups are searched side by side, so that ``near``, which compares the
    rows of one array with those of another, is asked about many pairs at once.
    """
    links, answers = [np.empty((0, 2), dtype=np.int64)], {}
    searches = {start: spanning_search(stop - start, _PAIRS * (stop - start) // n)
                for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), n])}
    while searches:
        asked = []
        for start, search in list(searches.items()):
            try:
                one, other = search.send(answers.get(start))
                asked.append((start, start + one, start + other))
            except StopIteration as end:
                links.append(np.array(end.value, dtype=np.int64).reshape(-1, 2) + start)
                del searches[start]
        if asked:
            starts, ones, others = zip(*asked)
            found = near(np.concatenate(ones), np.concatenate(others))
            answers = dict(zip(starts, np.split(found, np.cumsum([len(one) for one in ones])[:-1])))
    return np.concatenate(links)
