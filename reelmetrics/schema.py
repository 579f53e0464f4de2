"""Declared schemas of the ten source tables and their integrity rules, kept as data.

Every job reads and checks the tables through these declarations, so a column's type or
a rule is stated once.  Rule lists follow the service's relational schema: primary keys,
required columns, value rules, text length limits, references and cascading deletes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STRING = T.StringType()
DATE = T.DateType()
TS = T.TimestampNTZType()
PRICE = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "users": _struct(("user_id", LONG), ("email", STRING), ("password_hash", STRING), ("created_at", TS)),
    "profiles": _struct(("profile_id", LONG), ("user_id", LONG), ("name", STRING), ("age", INT)),
    "subscription_plans": _struct(("plan_id", LONG), ("plan_name", STRING), ("price", PRICE), ("max_devices", INT)),
    "subscriptions": _struct(
        ("subscription_id", LONG), ("user_id", LONG), ("plan_id", LONG),
        ("start_date", DATE), ("end_date", DATE), ("status", STRING),
    ),
    "movies_shows": _struct(
        ("content_id", LONG), ("title", STRING), ("content_type", STRING), ("release_year", INT),
        ("language", STRING), ("duration", INT), ("total_seasons", INT),
    ),
    "episodes": _struct(
        ("episode_id", LONG), ("content_id", LONG), ("season_number", INT),
        ("episode_number", INT), ("title", STRING), ("duration", INT),
    ),
    "genres": _struct(("genre_id", LONG), ("genre_name", STRING)),
    "content_genres": _struct(("content_id", LONG), ("genre_id", LONG)),
    "watch_history": _struct(
        ("history_id", LONG), ("profile_id", LONG), ("content_id", LONG),
        ("last_watched", TS), ("progress_percentage", INT),
    ),
    "ratings": _struct(
        ("rating_id", LONG), ("profile_id", LONG), ("content_id", LONG), ("rating", INT), ("review", STRING),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_SCHEMAS)

# The six tables the stored metrics are computed from.
METRIC_INPUTS: tuple[str, ...] = (
    "watch_history", "movies_shows", "episodes", "content_genres", "subscriptions", "genres",
)

PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "users": ("user_id",),
    "profiles": ("profile_id",),
    "subscription_plans": ("plan_id",),
    "subscriptions": ("subscription_id",),
    "movies_shows": ("content_id",),
    "episodes": ("episode_id",),
    "genres": ("genre_id",),
    "content_genres": ("content_id", "genre_id"),
    "watch_history": ("history_id",),
    "ratings": ("rating_id",),
}

# Unique keys checked for repeats: every primary key, then the two unique columns.
UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = tuple(PRIMARY_KEYS.items()) + (
    ("users", ("email",)),
    ("genres", ("genre_name",)),
)

# Columns declared NOT NULL, primary keys included, in schema order.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "users": ("user_id", "email", "password_hash"),
    "profiles": ("profile_id", "user_id", "name"),
    "subscription_plans": ("plan_id", "plan_name", "price", "max_devices"),
    "subscriptions": ("subscription_id", "user_id", "plan_id", "start_date", "end_date"),
    "movies_shows": ("content_id", "title"),
    "episodes": ("episode_id", "content_id", "season_number", "episode_number", "title", "duration"),
    "genres": ("genre_id", "genre_name"),
    "content_genres": ("content_id", "genre_id"),
    "watch_history": ("history_id", "profile_id", "content_id"),
    "ratings": ("rating_id", "profile_id", "content_id"),
}


@dataclass(frozen=True)
class DomainRule:
    """A value rule on one column; NULL always passes.

    kind is one of ">=", ">", "between" or "in"; bounds are inclusive for "between".
    """

    table: str
    column: str
    kind: str
    values: tuple


# The thirteen value rules of the schema.
DOMAIN_RULES: tuple[DomainRule, ...] = (
    DomainRule("profiles", "age", ">=", (0,)),
    DomainRule("subscription_plans", "price", ">=", (0,)),
    DomainRule("subscription_plans", "max_devices", ">", (0,)),
    DomainRule("subscriptions", "status", "in", ("active", "expired")),
    DomainRule("movies_shows", "content_type", "in", ("movie", "tv_show")),
    DomainRule("movies_shows", "release_year", ">", (1900,)),
    DomainRule("movies_shows", "duration", ">=", (0,)),
    DomainRule("movies_shows", "total_seasons", ">=", (0,)),
    DomainRule("episodes", "season_number", ">", (0,)),
    DomainRule("episodes", "episode_number", ">", (0,)),
    DomainRule("episodes", "duration", ">", (0,)),
    DomainRule("watch_history", "progress_percentage", "between", (0, 100)),
    DomainRule("ratings", "rating", "between", (1, 5)),
)

# Length limits of bounded text columns, in characters.
LENGTH_LIMITS: tuple[tuple[str, str, int], ...] = (
    ("users", "email", 255),
    ("profiles", "name", 255),
    ("subscription_plans", "plan_name", 50),
    ("subscriptions", "status", 10),
    ("movies_shows", "title", 255),
    ("movies_shows", "content_type", 10),
    ("movies_shows", "language", 50),
    ("episodes", "title", 255),
    ("genres", "genre_name", 100),
)


@dataclass(frozen=True)
class Reference:
    """A foreign key: child.column must name an existing parent.key.

    on_delete is "cascade" when deleting the parent removes the child rows, "restrict" when
    child rows forbid the delete.
    """

    child: str
    column: str
    parent: str
    key: str
    on_delete: str


# The ten references of the schema, in schema order.
REFERENCES: tuple[Reference, ...] = (
    Reference("profiles", "user_id", "users", "user_id", "cascade"),
    Reference("subscriptions", "user_id", "users", "user_id", "restrict"),
    Reference("subscriptions", "plan_id", "subscription_plans", "plan_id", "restrict"),
    Reference("episodes", "content_id", "movies_shows", "content_id", "cascade"),
    Reference("content_genres", "content_id", "movies_shows", "content_id", "cascade"),
    Reference("content_genres", "genre_id", "genres", "genre_id", "cascade"),
    Reference("watch_history", "profile_id", "profiles", "profile_id", "cascade"),
    Reference("watch_history", "content_id", "movies_shows", "content_id", "cascade"),
    Reference("ratings", "profile_id", "profiles", "profile_id", "cascade"),
    Reference("ratings", "content_id", "movies_shows", "content_id", "cascade"),
)


def cascades_from(table: str) -> tuple[Reference, ...]:
    return tuple(r for r in REFERENCES if r.parent == table and r.on_delete == "cascade")


def restrictions_on(table: str) -> tuple[Reference, ...]:
    return tuple(r for r in REFERENCES if r.parent == table and r.on_delete == "restrict")
