"""Single source of truth for table columns, keys and constraints.

Readers get their schemas from this module. The catalog, the relational database,
the loaders and the audit all use the constraints defined here.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column


@dataclass(frozen=True)
class Check:
    """A range constraint on a numeric column. Null values pass."""

    minimum: int
    minimum_allowed: bool = True
    up_to_current_year: bool = False

    def holds(self, value: Column, current_year: int) -> Column:
        """Return whether ``value`` is in range, or null if it is null."""
        meets_min = (
            value >= self.minimum if self.minimum_allowed else value > self.minimum
        )
        return (
            meets_min & (value <= current_year)
            if self.up_to_current_year
            else meets_min
        )

    def sql(self, column: str, current_year: str | None) -> str:
        """Return the check as a SQL predicate. The upper bound is omitted without a ``current_year`` expression."""
        meets_min = f"{column} {'>=' if self.minimum_allowed else '>'} {self.minimum}"
        return (
            f"{meets_min} AND {column} <= {current_year}"
            if self.up_to_current_year and current_year
            else meets_min
        )


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key referencing the key column of the same name in table ``parent``."""

    column: str
    parent: str
    on_delete: str


CHECKS = {
    "price": Check(0),
    "year": Check(1950, up_to_current_year=True),
    "mileage": Check(0),
    "engine_size": Check(0, minimum_allowed=False),
    "wheel_size": Check(0, minimum_allowed=False),
}


@dataclass(frozen=True)
class Table:
    """A table definition. ``name`` is used in code, SQL and CSV files; ``dataset`` names its Parquet data.

    ``unique`` columns must be non-null and unique. ``defaults`` holds SQL literals for
    columns missing from the input; explicit nulls are preserved.
    """

    name: str
    dataset: str
    columns: dict[str, str]
    key: tuple[str, ...] = ("listing_id",)
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    defaults: dict[str, str] = field(default_factory=dict)
    checked: bool = True

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ddl(self.columns)

    @property
    def checks(self) -> dict[str, Check]:
        """The range checks on this table's columns."""
        return {
            name: CHECKS[name]
            for name in self.columns
            if self.checked and name in CHECKS
        }


def ddl(columns: dict[str, str]) -> str:
    """Build a Spark DDL string from a mapping of column names to data types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


# Store tables.

LISTING_FK = ForeignKey("listing_id", "core", "CASCADE")
FEATURE_FK = ForeignKey("feature_id", "feature", "RESTRICT")


def _child_table(
    name: str, defaults: dict[str, str] | None = None, **columns: str
) -> Table:
    columns = {"listing_id": "bigint", **columns}
    return Table(
        name,
        f"listing_{name}",
        columns,
        foreign_keys=(LISTING_FK,),
        defaults=defaults or {},
    )


CORE = Table(
    "core", "listing_core", {"listing_id": "bigint", "url": "string"}, unique=("url",)
)
PRICING = _child_table("pricing", price="decimal(14,2)", year="int", mileage="int")
VEHICLE = _child_table("vehicle", make="string", model="string")
SPECS = _child_table(
    "specs",
    engine_size="decimal(5,2)",
    engine_type="string",
    transmission="string",
    drive_type="string",
    steering_wheel="string",
    wheel_size="decimal(5,2)",
    comfort="string",
)
APPEARANCE = _child_table(
    "appearance",
    body_type="string",
    color="string",
    interior_material="string",
    sunroof="boolean",
)
STATUS = _child_table(
    "status",
    {"cleared_customs": "false"},
    cleared_customs="boolean",
    condition="string",
)
FEATURE = Table(
    "feature",
    "comfort_feature",
    {"feature_id": "bigint", "feature_name": "string"},
    key=("feature_id",),
    unique=("feature_name",),
)
LISTING_FEATURE = Table(
    "listing_feature",
    "listing_feature",
    {"listing_id": "bigint", "feature_id": "bigint"},
    key=("listing_id", "feature_id"),
    foreign_keys=(LISTING_FK, FEATURE_FK),
)
FACT = Table(
    "listing_fact_part",
    "listing_fact_part",
    {
        "listing_id": "bigint",
        "year": "int",
        "price": "decimal(14,2)",
        "mileage": "int",
        "make": "string",
    },
    key=("listing_id", "year"),
    checked=False,
)

CHILD_TABLES = (PRICING, VEHICLE, SPECS, APPEARANCE, STATUS)
LISTING_TABLES = (CORE, *CHILD_TABLES)
BASE_TABLES = (*LISTING_TABLES, FEATURE, LISTING_FEATURE)
STORE_TABLES = (*BASE_TABLES, FACT)

# The six listing tables denormalized into one row per listing.
LISTING = Table(
    "listing",
    "listing",
    {name: dtype for table in LISTING_TABLES for name, dtype in table.columns.items()},
    unique=CORE.unique,
)
# Maps each listing attribute to the table that stores it.
TABLE_BY_COLUMN = {
    name: table.name
    for table in LISTING_TABLES
    for name in table.columns
    if name != "listing_id"
}
# The columns of the dashboard view.
FULL_COLUMNS = (
    "listing_id",
    "url",
    "make",
    "model",
    "year",
    "price",
    "mileage",
    "engine_size",
    "engine_type",
    "transmission",
    "drive_type",
    "body_type",
    "color",
    "interior_material",
    "sunroof",
    "cleared_customs",
    "condition",
)
# View definitions, portable across Spark and relational databases. Only identifiers are lowercase.
# Also group by LENGTH(make), because some databases ignore trailing spaces in string comparisons.
VIEWS = {
    "vw_listings_full": f"""
        SELECT {", ".join(FULL_COLUMNS)}
        FROM {{schema}}.core
        JOIN {{schema}}.pricing USING (listing_id)
        LEFT JOIN {{schema}}.vehicle USING (listing_id)
        LEFT JOIN {{schema}}.specs USING (listing_id)
        LEFT JOIN {{schema}}.appearance USING (listing_id)
        LEFT JOIN {{schema}}.status USING (listing_id)
    """,
    "vw_avg_price_make_year": """
        SELECT make, year, COUNT(*) AS listings, CAST(SUM(price) AS {double}) / COUNT(*) AS avg_price
        FROM {schema}.vehicle JOIN {schema}.pricing USING (listing_id)
        WHERE price IS NOT NULL AND year IS NOT NULL
        GROUP BY make, LENGTH(make), year
    """,
}


# Input schemas for crawl and supplier data.

# The 19 advert fields and their data types in a cleaned feed.
FEED_COLUMNS = {
    "url": "string",
    "make": "string",
    "model": "string",
    "price": "double",
    "body_type": "string",
    "year": "int",
    "engine_type": "string",
    "engine_size": "double",
    "transmission": "string",
    "drive_type": "string",
    "mileage": "bigint",
    "condition": "boolean",
    "steering_wheel": "boolean",
    "cleared_customs": "boolean",
    "color": "string",
    "wheel_size": "int",
    "interior_material": "string",
    "sunroof": "string",
    "comfort": "int",
}
FIELDS = tuple(FEED_COLUMNS)
_TEXT_FIELDS = dict.fromkeys(FIELDS, "string")

CRAWL_PAGES = Table(
    "crawl_pages",
    "crawl_pages",
    {
        "fetch_id": "bigint",
        "fetched_at": "timestamp",
        "page_kind": "string",
        "http_status": "int",
        "url": "string",
        "html": "string",
    },
    key=("fetch_id",),
)
RAW_ADVERTS = Table(
    "raw_adverts",
    "raw_adverts",
    {"record_id": "bigint", "scraped_at": "timestamp", **_TEXT_FIELDS},
    key=("record_id",),
)
WIDE_ROWS = Table(
    "wide_rows", "wide_rows", {"line_id": "bigint", **_TEXT_FIELDS}, key=("line_id",)
)
STAGED_ROWS = Table(
    "staged_rows",
    "staged_rows",
    {
        "line_id": "bigint",
        "delivered_on": "date",
        "file_name": "string",
        "listing_id": "string",
        **_TEXT_FIELDS,
        "feature_id": "string",
    },
    key=("line_id",),
)
ARCHIVE_TABLES = (CRAWL_PAGES, RAW_ADVERTS, WIDE_ROWS, STAGED_ROWS)

TABLES = {table.name: table for table in (*STORE_TABLES, *ARCHIVE_TABLES)}
