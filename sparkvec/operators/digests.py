"""Short forms of the matches of a radius join.

Rows that nearly equal each other all match, so matches can outnumber the rows
by far. Where only the groups, or each query's nearest match and the number of
its matches, are asked for, the task that finds the matches shortens them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

# Matches that a task gathers before it shortens them.
GATHERED = 1_000_000


def connecting(found: pd.DataFrame) -> pd.DataFrame:
    """Links from each matched row to the smallest id that matches connect it to; without distances."""
    ids, at = np.unique(np.r_[found["_qid"].to_numpy(np.int64), found["_cid"].to_numpy(np.int64)], return_inverse=True)
    a, b = np.split(at, 2)
    root = np.arange(len(ids))
    while (root[a] != root[b]).any():
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    linked = root != np.arange(len(ids))
    return pd.DataFrame({"_qid": ids[linked], "_cid": ids[root[linked]], "distance": np.nan})


def nearest(found: pd.DataFrame) -> pd.DataFrame:
    """Each query's nearest match, ties to the smaller id, with the number of its matches in ``_links``."""
    if "_links" not in found:
        found = found.assign(_links=np.int64(1))
    found = found.sort_values(["_qid", "distance", "_cid"], ignore_index=True)
    links = found.groupby("_qid")["_links"].sum()
    return found.drop_duplicates("_qid").assign(_links=links.to_numpy(np.int64))


DIGESTS = {"connecting": connecting, "nearest": nearest}


def digested(found: Iterator[pd.DataFrame], shorten: Callable[[pd.DataFrame], pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The digest of all matches of a block. What is held grows with the rows that match, not with their matches."""
    short, new, limit = [], [], GATHERED
    for part in found:
        new.append(part[["_qid", "_cid", "distance"]])
        if sum(map(len, new)) >= limit:
            short, new = [shorten(pd.concat([*short, shorten(pd.concat(new))]))], []
            limit = max(GATHERED, len(short[0]))
    if new:
        short.append(shorten(pd.concat(new)))
    if short:
        yield shorten(pd.concat(short))
