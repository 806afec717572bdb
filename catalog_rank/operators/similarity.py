"""Movies that are alike: rated alike by the same users, or made by the same people."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_rank.operators.ratings import valid_ratings

#: Groups that movies are dealt to: at least so many, and one for so many ratings.
LEAST_GROUPS, GROUP_RATINGS = 256, 1 << 18
#: Ratings sent, and pairs of ratings multiplied, at once.
SENT, PAIRED = 1 << 20, 1 << 21

#: A group's ratings, as the bytes of numpy arrays: those of one user after another, with each user's number and mean.
RATED = {"movies": np.int64, "ratings": np.float64, "sizes": np.int32, "means": np.float64}
RATED_SCHEMA = pa.schema([("group", pa.int32()), *((c, pa.binary()) for c in RATED)])


def _packed(values: np.ndarray, kind: type) -> bytes:
    """All first bytes, then all second ones, and so on, which compresses well."""
    return np.ascontiguousarray(values, kind).view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one range after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _cut(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Slices of neighbours with sizes of about ``most`` in all."""
    edges = np.flatnonzero(np.diff(np.cumsum(sizes) // most)) + 1
    return (slice(a, b) for a, b in zip([0, *edges], [*edges, len(sizes)], strict=True) if a < b)


def _group_of(movies: np.ndarray, groups: int) -> np.ndarray:
    mixed = movies.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) % np.uint64(groups)).astype(np.int32)


def _send(groups: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """To the group of each movie, once for every user, the user's ratings from the group's first movie on."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rated, means = batch.column("rated"), batch.column("mean").to_numpy()
            sizes = np.diff(rated.offsets.to_numpy())
            movies, ratings = (rated.flatten().field(c).to_numpy() for c in ("movieId", "rating"))
            user = np.repeat(np.arange(len(sizes)), sizes)
            _, first = np.unique(_group_of(movies, groups).astype(np.int64) * len(sizes) + user, return_index=True)
            group, left = _group_of(movies[first], groups), np.cumsum(sizes)[user[first]] - first
            # A user's last movie has nothing after it to be paired with.
            first, group, left = (x[left > 1] for x in (first, group, left))
            for part in _cut(left, SENT):
                rows = []
                edges = np.flatnonzero(np.diff(group[part], prepend=-1, append=-1))
                for a, b in zip(edges + part.start, edges[1:] + part.start, strict=False):
                    at = _ranges(first[a:b], left[a:b])
                    values = (movies[at], ratings[at], left[a:b], means[user[first[a:b]]])
                    rows.append({"group": group[a]} | {c: _packed(v, t) for (c, t), v in zip(RATED.items(), values, strict=True)})
                yield pa.RecordBatch.from_pylist(rows, RATED_SCHEMA)

    return of_batches


def _summed(keys: np.ndarray, users: np.ndarray | None, products: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each key once, with its number of users and the sum of its products."""
    keys, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
    users = counts if users is None else np.bincount(place, users, len(keys)).astype(np.int64)
    return keys, users, np.bincount(place, products, len(keys))


def _pairs_of_group(rows: list[dict], groups: int, least_users: int) -> Iterator[pa.RecordBatch]:
    """The group's movies with those after them in users' lists: users in common and the sum of products."""
    movies, ratings, sizes, means = (np.concatenate([_unpacked(r[c], t) for r in rows]) for c, t in RATED.items())
    apart = ratings - np.repeat(means, sizes)
    apart[np.abs(apart) <= 1e-9] = 0.0
    ids, movie = np.unique(movies, return_inverse=True)
    after = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(movies)) - 1
    own = np.flatnonzero((_group_of(ids, groups) == rows[0]["group"])[movie] & (after > 0))
    own = own[np.argsort(movie[own], kind="stable")]
    edges = np.flatnonzero(np.diff(movie[own], prepend=-1, append=-1))
    # Whole movies at a time; the users of a very popular one are added up in parts.
    for some in _cut(np.add.reduceat(after[own], edges[:-1]) if len(own) else own, PAIRED):
        here, sums = own[edges[some.start] : edges[some.stop]], []
        for part in _cut(after[here], PAIRED):
            one = np.repeat(here[part], after[here[part]])
            other = _ranges(here[part] + 1, after[here[part]])
            sums.append(_summed(movie[one] * len(ids) + movie[other], None, apart[one] * apart[other]))
        keys, users, products = sums[0] if len(sums) == 1 else _summed(*map(np.concatenate, zip(*sums, strict=True)))
        alike = (users >= least_users) & (products > 0)
        columns = (ids[keys[alike] // len(ids)], ids[keys[alike] % len(ids)], users[alike], products[alike])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["movieId", "other_id", "n_users", "product"])


def _pair(groups: int, least_users: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The pairs of each group; rows come sorted by group."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[dict] = []
        for row in (row for batch in batches for row in batch.to_pylist()):
            if waiting and waiting[0]["group"] != row["group"]:
                yield from _pairs_of_group(waiting, groups, least_users)
                waiting = []
            waiting.append(row)
        if waiting:
            yield from _pairs_of_group(waiting, groups, least_users)

    return of_batches


def similar_movies(ratings: DataFrame, k: int = 10, least_users: int = 5) -> DataFrame:
    """Per movie, the ``k`` movies that the same users rated most alike.

    Takes typed events; a user's last rating of a movie counts, as its deviation
    from the mean of the user's ratings. The similarity of two movies is the
    cosine of their deviations over all users. Partners have ``least_users``
    users in common at least and a similarity above 0 at six decimals.
    Returns ``movieId``, ``rank``, ``similar_id``, ``similarity``, ``n_users``.

    Movies with fewer raters than ``least_users``, or none who deviates, can't
    have a partner and are dropped before movies are paired.

    The pairs of movies within users' lists are many times the ratings, so they
    are never shuffled. Movies are dealt to groups, each of which gets the lists
    of its movies' users and adds up all pairs of these movies in one place. Lists
    begin with the least rated movies, and a movie is paired with those after
    it, so popular movies have few to be paired with.
    """
    rows = valid_ratings(ratings).where("userId is not null and abs(rating) < double('infinity')")
    last = rows.groupBy("userId", "movieId").agg(F.max(F.struct("ts", "rating"))["rating"].alias("rating"))
    means = last.groupBy("userId").agg(F.avg("rating").alias("mean"))
    apart = F.col("rating") - F.col("mean")
    deviations = last.join(means, "userId").select("userId", "movieId", F.when(F.abs(apart) > 1e-9, apart).otherwise(0.0).alias("deviation"))
    lengths = deviations.groupBy("movieId").agg(F.sum(F.col("deviation") * F.col("deviation")).alias("square"), F.count("*").alias("raters"))
    lengths = lengths.where((F.col("raters") >= least_users) & (F.col("square") > 0))
    listed = F.array_sort(F.collect_list(F.struct("raters", "movieId", "rating")))
    lists = last.join(lengths, "movieId").groupBy("userId").agg(listed.alias("rated")).where(F.size("rated") > 1).join(means, "userId")
    groups = max(LEAST_GROUPS, ratings.count() // GROUP_RATINGS)
    shared = (
        lists.select("rated", "mean")
        .mapInArrow(_send(groups), "group int, movies binary, ratings binary, sizes binary, means binary")
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(_pair(groups, least_users), "movieId long, other_id long, n_users long, product double")
    )
    squares = lengths.select("movieId", "square")
    pairs = (
        shared.join(squares, "movieId")
        .join(squares.toDF("other_id", "other_square"), "other_id")
        .withColumn("similarity", F.col("product") / F.sqrt(F.col("square") * F.col("other_square")))
        .where(F.round("similarity", 6) > 0)
    )
    sides = F.array(*(F.struct(F.col(a).alias("movieId"), F.col(b).alias("similar_id")) for a, b in (("movieId", "other_id"), ("other_id", "movieId"))))
    both = pairs.select(F.inline(sides), "similarity", "n_users")
    order = Window.partitionBy("movieId").orderBy(F.desc(F.round("similarity", 6)), "similar_id")
    ranked = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("movieId", "rank", "similar_id", "similarity", "n_users")


def twin_movies(casts: DataFrame, least_similarity: float = 0.8, least_names: int = 5) -> DataFrame:
    """Pairs of movies with nearly equal casts: ``movie_a`` < ``movie_b``, ``n_common`` and ``similarity``.

    Takes ``movieId`` and ``name_key``. Similarity is the share of all names of
    either cast that are in both; movies with fewer than ``least_names`` are
    left out.

    Two casts that similar have one of their rarest names in common. So only
    these, as few of each cast as the similarity allows to differ and one more,
    bring movies together, and people credited everywhere pair nobody.
    """
    names = casts.where("movieId is not null and name_key is not null").select("movieId", "name_key").distinct()
    credits = names.groupBy("name_key").agg(F.count("*").alias("credits"))
    ordered = F.array_sort(F.collect_list(F.struct("credits", "name_key")))["name_key"]
    movies = names.join(credits, "name_key").groupBy("movieId").agg(ordered.alias("names")).where(F.size("names") >= least_names)
    size = F.size("names")
    telling = size - F.ceil(size * least_similarity - 1e-9).cast("int") + 1
    keys = movies.select("movieId", size.alias("size"), F.explode(F.slice("names", F.lit(1), telling)).alias("name_key"))
    near = F.col("a.size").between(F.col("b.size") * least_similarity - 1e-9, F.col("b.size") / least_similarity + 1e-9)
    met = keys.alias("a").join(keys.alias("b"), "name_key").where((F.col("a.movieId") < F.col("b.movieId")) & near)
    pairs = met.select(F.col("a.movieId").alias("movie_a"), F.col("b.movieId").alias("movie_b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(movies.toDF(f"movie_{side}", f"names_{side}"), f"movie_{side}")
    common = F.size(F.array_intersect("names_a", "names_b")).cast("bigint")
    counted = pairs.withColumn("n_common", common)
    share = F.col("n_common") / (F.size("names_a") + F.size("names_b") - F.col("n_common"))
    return counted.select("movie_a", "movie_b", "n_common", share.alias("similarity")).where(F.col("similarity") >= least_similarity)
