"""The movie catalogue model: bronze inputs, JSON element schemas and the eight silver tables."""

from __future__ import annotations

from pyspark.sql import types as T

from marquee.functions.json import element_schema
from marquee.spec import TableSpec, element, parent

BRONZE_CREDITS = "bronze_credits"
BRONZE_MOVIES = "bronze_movies"
LANDING_CSV = "landing_csv"

STR, LONG, INT, DBL, FLT, DATE, TS = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.FloatType(),
    T.DateType(),
    T.TimestampType(),
)

# Element fields read from each JSON column.
CAST_ELEMENT = element_schema(
    [("cast_id", LONG), ("character", STR), ("credit_id", STR), ("gender", LONG), ("id", LONG), ("name", STR)]
)
CREW_ELEMENT = element_schema(
    [("credit_id", STR), ("department", STR), ("gender", LONG), ("id", LONG), ("job", STR), ("name", STR)]
)
ID_NAME_ELEMENT = element_schema([("id", LONG), ("name", STR)])
COUNTRY_ELEMENT = element_schema([("iso_3166_1", STR), ("name", STR)])
LANGUAGE_ELEMENT = element_schema([("iso_639_1", STR), ("name", STR)])

JSON_COLUMNS = {
    BRONZE_CREDITS: {"cast": CAST_ELEMENT, "crew": CREW_ELEMENT},
    BRONZE_MOVIES: {
        "genres": ID_NAME_ELEMENT,
        "keywords": ID_NAME_ELEMENT,
        "production_companies": ID_NAME_ELEMENT,
        "production_countries": COUNTRY_ELEMENT,
        "spoken_languages": LANGUAGE_ELEMENT,
    },
}

# Bronze schemas as landed from CSV.
BRONZE_CREDITS_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", LONG),
        T.StructField("title", STR),
        T.StructField("cast", STR),
        T.StructField("crew", STR),
        T.StructField("event_time", TS),
    ]
)
BRONZE_MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("id", LONG),
        T.StructField("title", STR),
        T.StructField("budget", LONG),
        T.StructField("homepage", STR),
        T.StructField("original_language", STR),
        T.StructField("original_title", STR),
        T.StructField("overview", STR),
        T.StructField("popularity", DBL),
        T.StructField("release_date", STR),
        T.StructField("revenue", LONG),
        T.StructField("runtime", DBL),
        T.StructField("status", STR),
        T.StructField("tagline", STR),
        T.StructField("vote_average", DBL),
        T.StructField("vote_count", LONG),
        T.StructField("genres", STR),
        T.StructField("keywords", STR),
        T.StructField("production_companies", STR),
        T.StructField("production_countries", STR),
        T.StructField("spoken_languages", STR),
        T.StructField("event_time", TS),
    ]
)

CAST = TableSpec(
    "cast",
    BRONZE_CREDITS,
    (
        parent("movie_id"),
        parent("title"),
        element("cast_id"),
        element("character"),
        element("credit_id"),
        element("gender"),
        element("id"),
        element("name"),
    ),
    "cast",
    CAST_ELEMENT,
)
CREW = TableSpec(
    "crew",
    BRONZE_CREDITS,
    (
        parent("movie_id"),
        parent("title"),
        element("credit_id"),
        element("department"),
        element("gender"),
        element("id"),
        element("job"),
        element("name"),
    ),
    "crew",
    CREW_ELEMENT,
)
MOVIES = TableSpec(
    "movies",
    BRONZE_MOVIES,
    (
        parent("id", "movie_id", "string"),
        parent("title"),
        parent("budget", to="double"),
        parent("homepage"),
        parent("original_language"),
        parent("original_title"),
        parent("overview"),
        parent("popularity", to="float"),
        parent("release_date", to="date"),
        parent("revenue", to="double"),
        parent("runtime", to="int"),
        parent("status"),
        parent("tagline"),
        parent("vote_average", to="float"),
        parent("vote_count", to="int"),
    ),
)


def _id_name_child(name: str) -> TableSpec:
    return TableSpec(
        name,
        BRONZE_MOVIES,
        (parent("id", "movie_id", "string"), element("id", to="int"), element("name")),
        name,
        ID_NAME_ELEMENT,
    )


GENRES = _id_name_child("genres")
KEYWORDS = _id_name_child("keywords")
PRODUCTION_COMPANIES = _id_name_child("production_companies")
PRODUCTION_COUNTRIES = TableSpec(
    "production_countries",
    BRONZE_MOVIES,
    (parent("id", "movie_id", "string"), element("iso_3166_1"), element("name")),
    "production_countries",
    COUNTRY_ELEMENT,
)
SPOKEN_LANGUAGES = TableSpec(
    "spoken_languages",
    BRONZE_MOVIES,
    (parent("id", "movie_id", "string"), element("iso_639_1"), element("name")),
    "spoken_languages",
    LANGUAGE_ELEMENT,
)

# Publishing order of the silver tables.
SILVER_SPECS: tuple[TableSpec, ...] = (
    CAST,
    CREW,
    MOVIES,
    GENRES,
    KEYWORDS,
    PRODUCTION_COMPANIES,
    PRODUCTION_COUNTRIES,
    SPOKEN_LANGUAGES,
)
SPECS_BY_NAME = {s.name: s for s in SILVER_SPECS}

# Expected stored schema of every silver table: names, order and types.
SILVER_SCHEMAS: dict[str, T.StructType] = {
    "cast": T.StructType(
        [
            T.StructField(n, t)
            for n, t in [
                ("movie_id", LONG),
                ("title", STR),
                ("cast_id", LONG),
                ("character", STR),
                ("credit_id", STR),
                ("gender", LONG),
                ("id", LONG),
                ("name", STR),
            ]
        ]
    ),
    "crew": T.StructType(
        [
            T.StructField(n, t)
            for n, t in [
                ("movie_id", LONG),
                ("title", STR),
                ("credit_id", STR),
                ("department", STR),
                ("gender", LONG),
                ("id", LONG),
                ("job", STR),
                ("name", STR),
            ]
        ]
    ),
    "movies": T.StructType(
        [
            T.StructField(n, t)
            for n, t in [
                ("movie_id", STR),
                ("title", STR),
                ("budget", DBL),
                ("homepage", STR),
                ("original_language", STR),
                ("original_title", STR),
                ("overview", STR),
                ("popularity", FLT),
                ("release_date", DATE),
                ("revenue", DBL),
                ("runtime", INT),
                ("status", STR),
                ("tagline", STR),
                ("vote_average", FLT),
                ("vote_count", INT),
            ]
        ]
    ),
    "genres": T.StructType([T.StructField("movie_id", STR), T.StructField("id", INT), T.StructField("name", STR)]),
    "keywords": T.StructType([T.StructField("movie_id", STR), T.StructField("id", INT), T.StructField("name", STR)]),
    "production_companies": T.StructType(
        [T.StructField("movie_id", STR), T.StructField("id", INT), T.StructField("name", STR)]
    ),
    "production_countries": T.StructType(
        [T.StructField("movie_id", STR), T.StructField("iso_3166_1", STR), T.StructField("name", STR)]
    ),
    "spoken_languages": T.StructType(
        [T.StructField("movie_id", STR), T.StructField("iso_639_1", STR), T.StructField("name", STR)]
    ),
}
