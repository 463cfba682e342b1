"""Analytic views of the current catalogue: dimensions, summaries, rankings and trends.

All of them start from the latest delivery per title (``plans.current``). Joins between
titles and credit elements are equi-joins on the title id; Spark picks a sort-merge
join and adaptive execution switches to a broadcast only when the measured side is
small. Aggregates combine per partition before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.text import name_key, title_key, tokens
from marquee.operators.ranking import rank_within, top_k
from marquee.operators.sequence import previous_in_group
from marquee.plans.current import (
    current_cast,
    current_crew,
    id_to_int,
    latest_credit_rows,
    latest_movie_rows,
    latest_scalar_rows,
    list_elements,
    stored_current,
    typed_current,
    typed_with_lists,
)


def _movies(spark, root) -> DataFrame:
    return typed_with_lists(latest_movie_rows(spark, root))


def _genre_names(movies: DataFrame, keep: list[str]) -> DataFrame:
    """(kept columns, genre) with each non-NULL genre name once per title."""
    names = F.array_distinct(F.filter(F.transform("genres", lambda e: e["name"]), lambda x: x.isNotNull()))
    return movies.select(*keep, F.explode(names).alias("genre"))


def _keyword_ids(movies: DataFrame, keep: list[str]) -> DataFrame:
    """(kept columns, keyword_id) with each non-NULL keyword id once per title."""
    ids = F.array_distinct(F.filter(F.transform("keywords", lambda e: id_to_int(e["id"])), lambda x: x.isNotNull()))
    return movies.select(*keep, F.explode(ids).alias("keyword_id"))


def most_frequent(df: DataFrame, key: list[str], value: str, out: str) -> DataFrame:
    """Per key, the most frequent non-NULL value, ties to the smallest (by code point)."""
    counted = df.filter(F.col(value).isNotNull()).groupBy(*key, value).agg(F.count(F.lit(1)).alias("_c"))
    best = counted.groupBy(*key).agg(F.min(F.struct((-F.col("_c")).alias("c"), F.col(value).alias("v"))).alias("_b"))
    return best.select(*key, F.col("_b.v").alias(out))


# Dimensions


def people_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per person in the current credits: canonical name and gender, credit counts."""
    cast = current_cast(spark, root).select("movie_id", "id", "name", "gender", F.lit(True).alias("is_cast"))
    crew = current_crew(spark, root).select("movie_id", "id", "name", "gender", F.lit(False).alias("is_cast"))
    els = cast.unionByName(crew).filter(F.col("id").isNotNull()).withColumn("form", name_key(F.col("name")))
    names = most_frequent(els, ["id"], "form", "name")
    stats = els.groupBy("id").agg(
        F.count_if(F.col("gender") == 1).alias("g1"),
        F.count_if(F.col("gender") == 2).alias("g2"),
        F.count_if("is_cast").alias("cast_credits"),
        F.count_if(~F.col("is_cast")).alias("crew_credits"),
        F.count_distinct("movie_id").alias("movies"),
    )
    gender = F.when((F.col("g1") > 0) & (F.col("g1") >= F.col("g2")), 1).when(F.col("g2") > 0, 2).otherwise(0)
    people = stats.join(names, "id", "left").select(
        F.col("id").alias("person_id"),
        "name",
        gender.cast("bigint").alias("gender"),
        "cast_credits",
        "crew_credits",
        "movies",
    )
    return stored_current(spark, people, "people")


CATALOG_KINDS = [
    ("genre", "genres", "id"),
    ("keyword", "keywords", "id"),
    ("company", "production_companies", "id"),
    ("country", "production_countries", "iso_3166_1"),
    ("language", "spoken_languages", "iso_639_1"),
]


def _code_name(code: str):
    """Element -> (code, name): numeric ids as decimal text, ISO codes exactly."""
    if code == "id":
        return lambda e: F.struct(id_to_int(e["id"]).cast("string").alias("code"), e["name"].alias("name"))
    return lambda e: F.struct(e[code].alias("code"), e["name"].alias("name"))


def catalog_elements(movies: DataFrame) -> DataFrame:
    """(kind, code, name, movie_id) for every element of the five catalogue lists."""
    parts = []
    for kind, column, code in CATALOG_KINDS:
        parts.append(movies.select(F.lit(kind).alias("kind"), "movie_id", F.inline(F.transform(column, _code_name(code)))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("code").isNotNull())


def catalog(movies: DataFrame) -> DataFrame:
    els = catalog_elements(movies)
    names = most_frequent(els, ["kind", "code"], "name", "name")
    counts = els.groupBy("kind", "code").agg(F.count_distinct("movie_id").alias("movies"))
    return counts.join(names, ["kind", "code"], "left").select("kind", "code", "name", "movies")


def catalog_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Lookup tables of genres, keywords, companies, countries and languages, written with
    one folder per kind, and read back."""
    from marquee.session import run_dir
    from marquee.sources.tables import read_table, write_table

    path = f"{run_dir(spark, 'current')}/catalog"
    write_table(catalog(_movies(spark, root)), path, partition_by=["kind"])
    return read_table(spark, path).select("kind", "code", "name", "movies")


# Summaries


def genre_yearly_summary(spark: SparkSession, root: str) -> DataFrame:
    m = _movies(spark, root).filter(F.col("release_date").isNotNull())
    g = _genre_names(m, ["movie_id", "release_date", "budget", "revenue", "vote_average", "vote_count"])
    return g.groupBy("genre", F.year("release_date").alias("release_year")).agg(
        F.count(F.lit(1)).alias("movies"),
        F.sum("budget").alias("total_budget"),
        F.sum("revenue").alias("total_revenue"),
        F.avg(F.when(F.col("vote_count") > 0, F.col("vote_average").cast("double"))).alias("avg_vote"),
    )


def top_grossing_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-grossing current titles of each genre, ties included."""
    m = _movies(spark, root).filter(F.col("revenue") > 0)
    g = _genre_names(m, ["movie_id", "title", "revenue"])
    return top_k(g, ["genre"], "revenue", 10).select("genre", "movie_id", "title", "revenue", "rank")


def company_profit_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Companies by return on budget; ranked among those with at least three titles."""
    movies = _movies(spark, root)
    names = catalog(movies).filter(F.col("kind") == "company").select(F.col("code").cast("int").alias("company_id"), "name")
    m = movies.filter((F.col("budget") > 0) & (F.col("revenue") > 0))
    ids = F.array_distinct(
        F.filter(F.transform("production_companies", lambda e: id_to_int(e["id"])), lambda x: x.isNotNull())
    )
    pc = m.select("movie_id", "budget", "revenue", F.explode(ids).alias("company_id"))
    agg = pc.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("movies"), F.sum("budget").alias("total_budget"), F.sum("revenue").alias("total_revenue")
    ).withColumn("roi", F.col("total_revenue") / F.col("total_budget"))
    ranked = rank_within(agg.filter(F.col("movies") >= 3), [], "roi", descending=True).select("company_id", "rank")
    return (
        agg.join(ranked, "company_id", "left")
        .join(names, "company_id", "left")
        .select("company_id", F.col("name").alias("company_name"), "movies", "total_budget", "total_revenue", "roi", "rank")
    )


def _titles_per_person(els: DataFrame) -> DataFrame:
    return els.filter(F.col("id").isNotNull()).select(F.col("id").alias("person_id"), "movie_id").distinct()


def actor_career_span(spark: SparkSession, root: str) -> DataFrame:
    pairs = _titles_per_person(current_cast(spark, root))
    m = current_movies_typed(spark, root).select("movie_id", "release_date", "revenue")
    j = pairs.join(m, "movie_id")
    return j.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("movies"),
        F.min(F.year("release_date")).alias("first_year"),
        F.max(F.year("release_date")).alias("last_year"),
        F.sum("revenue").alias("total_revenue"),
    )


def current_movies_typed(spark: SparkSession, root: str) -> DataFrame:
    return typed_current(latest_scalar_rows(spark, root))


def director_track_record(spark: SparkSession, root: str) -> DataFrame:
    crew = current_crew(spark, root).filter(F.col("job") == "Director")
    pairs = _titles_per_person(crew)
    m = current_movies_typed(spark, root).select("movie_id", "vote_average", "vote_count", "revenue")
    return pairs.join(m, "movie_id").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("movies"),
        F.avg(F.when(F.col("vote_count") > 0, F.col("vote_average").cast("double"))).alias("avg_vote"),
        F.sum("revenue").alias("total_revenue"),
    )


def cast_gender_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    cast = current_cast(spark, root).select("movie_id", "gender")
    m = current_movies_typed(spark, root).filter(F.col("release_date").isNotNull()).select(
        "movie_id", F.year("release_date").alias("release_year")
    )
    agg = cast.join(m, "movie_id").groupBy("release_year").agg(
        F.count_if(F.col("gender") == 1).alias("female"),
        F.count_if(F.col("gender") == 2).alias("male"),
        F.count_if(F.col("gender").isNull() | ~F.col("gender").isin(1, 2)).alias("unknown"),
    )
    known = F.col("female") + F.col("male")
    return agg.withColumn("female_share", F.when(known > 0, F.col("female") / known))


def crew_department_sizes(spark: SparkSession, root: str) -> DataFrame:
    return current_crew(spark, root).groupBy("movie_id", "department").agg(
        F.count(F.lit(1)).alias("credits"), F.count_distinct("id").alias("people")
    )


def language_country_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Titles per (spoken language, production country) pair; the pairs of one title are
    the product of its two short code lists, deduplicated first."""
    m = _movies(spark, root)
    langs = F.array_distinct(F.filter(F.transform("spoken_languages", lambda e: e["iso_639_1"]), lambda x: x.isNotNull()))
    ctys = F.array_distinct(F.filter(F.transform("production_countries", lambda e: e["iso_3166_1"]), lambda x: x.isNotNull()))
    pairs = m.select(
        "movie_id",
        F.explode(F.flatten(F.transform(langs, lambda l: F.transform(ctys, lambda c: F.struct(l.alias("iso_639_1"), c.alias("iso_3166_1")))))).alias("p"),
    )
    return pairs.groupBy("p.iso_639_1", "p.iso_3166_1").agg(F.count(F.lit(1)).alias("movies"))


def _distinct_ids(col: str, where=None):
    xs = F.transform(col, lambda e: e["id"])
    if where is not None:
        xs = F.transform(F.filter(col, where), lambda e: e["id"])
    return F.array_sort(F.array_distinct(F.filter(xs, lambda x: x.isNotNull())))


def movie_wide_profile(spark: SparkSession, root: str) -> DataFrame:
    """One serving row per current title; every list is computed from the title's own
    latest rows with array functions, so no element is exploded or regrouped."""
    from marquee.functions.json import elements
    from marquee.plans.movies import CAST_ELEMENT, CREW_ELEMENT

    m = _movies(spark, root)
    genres = F.array_sort(F.array_distinct(F.filter(F.transform("genres", lambda e: e["name"]), lambda x: x.isNotNull())))
    movies = m.select("movie_id", "title", "release_date", F.coalesce(genres, F.array().cast("array<string>")).alias("genres"))
    cr = latest_credit_rows(spark, root).select(
        "movie_id", elements(F.col("cast"), CAST_ELEMENT).alias("c"), elements(F.col("crew"), CREW_ELEMENT).alias("w")
    )
    credits = cr.select(
        "movie_id",
        _distinct_ids("w", lambda e: e["job"] == "Director").alias("director_ids"),
        F.coalesce(F.array_size(_distinct_ids("c")), F.lit(0)).alias("cast_size"),
        F.coalesce(F.array_size(_distinct_ids("w")), F.lit(0)).alias("crew_size"),
    )
    out = movies.join(credits, "movie_id", "left").select(
        "movie_id",
        "title",
        "release_date",
        "genres",
        F.coalesce("director_ids", F.array().cast("array<bigint>")).alias("director_ids"),
        F.coalesce(F.col("cast_size").cast("bigint"), F.lit(0).cast("bigint")).alias("cast_size"),
        F.coalesce(F.col("crew_size").cast("bigint"), F.lit(0).cast("bigint")).alias("crew_size"),
    )
    return stored_current(spark, out, "movie_profile")


def keyword_inverted_index(spark: SparkSession, root: str) -> DataFrame:
    """Token -> ascending ids of current titles whose keyword names contain it."""
    m = _movies(spark, root)
    names = m.select("movie_id", F.explode(F.transform("keywords", lambda e: e["name"])).alias("name"))
    toks = names.select("movie_id", F.explode(tokens(F.col("name"))).alias("token"))
    idx = toks.groupBy("token").agg(F.array_sort(F.collect_set("movie_id")).alias("movie_ids"))
    return idx.select("token", "movie_ids", F.size("movie_ids").alias("movies"))


def release_month_seasonality(spark: SparkSession, root: str) -> DataFrame:
    m = current_movies_typed(spark, root).filter(F.col("release_date").isNotNull())
    return m.groupBy(F.month("release_date").alias("month")).agg(
        F.count(F.lit(1)).alias("movies"), F.avg(F.when(F.col("revenue") > 0, F.col("revenue"))).alias("avg_revenue")
    )


def popularity_percentile_in_year(spark: SparkSession, root: str) -> DataFrame:
    m = current_movies_typed(spark, root).filter(F.col("release_date").isNotNull() & F.col("popularity").isNotNull())
    m = m.select("movie_id", F.year("release_date").alias("release_year"), "popularity")
    r = rank_within(m, ["release_year"], "popularity", descending=False)
    n = F.col("group_size")
    pct = F.when(n > 1, (F.col("rank") - 1) / (n - 1)).otherwise(F.lit(0.0))
    return r.select("movie_id", "release_year", "popularity", "rank", pct.cast("double").alias("pct"))


def runtime_median_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Exact median runtime per genre. Spark's exact percentile keeps a value -> count map,
    so memory follows the number of distinct runtimes, not of titles."""
    m = _movies(spark, root).filter(F.col("runtime") > 0)
    g = _genre_names(m, ["movie_id", "runtime"])
    return g.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movies"), F.percentile(F.col("runtime").cast("double"), F.lit(0.5)).alias("median_runtime")
    )


def weighted_rating_chart(spark: SparkSession, root: str) -> DataFrame:
    """Top 250 by a vote-weighted rating that shrinks thinly voted titles to the mean."""
    m = current_movies_typed(spark, root).filter((F.col("vote_count") > 0) & F.col("vote_average").isNotNull())
    stats = m.agg(
        F.avg(F.col("vote_average").cast("double")).alias("c"),
        F.expr("percentile_disc(0.9) within group (order by vote_count)").alias("m"),
    ).first()
    c, mv = stats["c"], stats["m"]
    if mv is None:
        return m.select("movie_id", "title", "vote_count", "vote_average", F.lit(None).cast("double").alias("score"), F.lit(None).cast("int").alias("rank")).limit(0)
    v, r = F.col("vote_count").cast("double"), F.col("vote_average").cast("double")
    score = v / (v + F.lit(float(mv))) * r + F.lit(float(mv)) / (v + F.lit(float(mv))) * F.lit(c)
    q = m.filter(F.col("vote_count") >= mv).withColumn("score", score)
    return top_k(q, [], "score", 250).select("movie_id", "title", "vote_count", "vote_average", "score", "rank")


def actor_running_credit_count(spark: SparkSession, root: str) -> DataFrame:
    """Each actor's titles in release order with a running count and the gap to the
    previous title; sequenced by release-date ranges so a prolific person is spread out."""
    pairs = _titles_per_person(current_cast(spark, root))
    m = current_movies_typed(spark, root).filter(F.col("release_date").isNotNull()).select("movie_id", "release_date")
    j = pairs.join(m, "movie_id").withColumn("_day", F.unix_date("release_date"))
    seq = previous_in_group(j, ["person_id"], "_day", ["movie_id", "release_date"], tiebreak=["movie_id"])
    return seq.select(
        "person_id",
        "movie_id",
        "release_date",
        F.col("position").alias("credit_number"),
        F.col("prev_movie_id").alias("previous_movie_id"),
        F.datediff("release_date", "prev_release_date").cast("int").alias("days_since_previous"),
    )


def keyword_trends(spark: SparkSession, root: str) -> DataFrame:
    m = _movies(spark, root).filter(F.col("release_date").isNotNull())
    k = _keyword_ids(m.withColumn("release_year", F.year("release_date")), ["movie_id", "release_year"])
    cnt = k.groupBy("keyword_id", "release_year").agg(F.count(F.lit(1)).alias("movies"))
    prev = cnt.select("keyword_id", (F.col("release_year") + 1).alias("release_year"), F.col("movies").alias("prev_year_movies"))
    out = cnt.join(prev, ["keyword_id", "release_year"], "left").fillna(0, ["prev_year_movies"])
    return out.select("keyword_id", "release_year", "movies", "prev_year_movies", (F.col("movies") - F.col("prev_year_movies")).alias("change"))


def homepage_hosts(spark: SparkSession, root: str) -> DataFrame:
    m = _movies(spark, root).filter(F.col("homepage").contains("://"))
    host = F.lower(F.regexp_extract("homepage", r"://([^/?#:]*)", 1))
    return m.select("movie_id", host.alias("host")).filter(F.col("host") != "").groupBy("host").agg(
        F.count_distinct("movie_id").alias("movies")
    )


def same_title_same_year(spark: SparkSession, root: str) -> DataFrame:
    m = current_movies_typed(spark, root).filter(F.col("title").isNotNull() & F.col("release_date").isNotNull())
    keyed = m.select("movie_id", title_key(F.col("title")).alias("norm_title"), F.year("release_date").alias("release_year"))
    g = keyed.groupBy("norm_title", "release_year").agg(F.array_sort(F.collect_set("movie_id")).alias("movie_ids"))
    return g.select("norm_title", "release_year", "movie_ids", F.size("movie_ids").alias("n")).filter(F.col("n") >= 2)
