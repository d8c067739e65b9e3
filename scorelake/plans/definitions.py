"""Classes for declaring a sport's feeds and models."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from scorelake.functions.quoting import utc_timestamp
from scorelake.lake import Lake
from scorelake.operators.frames import query
from scorelake.sources.landing import LandingZone


def _select_all(relation: str) -> str:
    return f"SELECT * FROM {relation}"


def get_serving_schema(sport: str) -> str:
    """Return the name of the schema that a sport's bronze tables are loaded into."""
    return f"raw_{sport}"


@dataclass(frozen=True, eq=False, kw_only=True)
class Dataset(ABC):
    """A dataset that can be read from the catalog or recomputed from landing zone files.

    Recomputing builds a single lazy plan, which lets a mart, report or model run standalone.
    """

    name: str

    def __str__(self) -> str:
        return self.name

    def read(self, lake: Lake) -> DataFrame:
        """Read the dataset from the catalog or the landing zone, depending on the run settings."""
        return (
            self.stored(lake)
            if lake.settings.from_stored
            else self.from_landing(lake.landing)
        )

    @abstractmethod
    def stored(self, lake: Lake) -> DataFrame:
        """Read the dataset as persisted by the last load or transform."""

    @abstractmethod
    def from_landing(self, landing: LandingZone) -> DataFrame:
        """Compute the dataset from landing zone files without persisting anything."""

    @abstractmethod
    def as_of(self, lake: Lake, timestamp: str) -> DataFrame:
        """Compute the dataset from serving rows fetched at or before a UTC ``timestamp``."""


@dataclass(frozen=True, eq=False, kw_only=True)
class Feed(Dataset):
    """A dataset stored in a bronze table and a serving table of the same name.

    Attributes:
        sport: The sport's bronze namespace.
        landed: The source dataset in the landing zone.
        source: The lineage label.
        id_column: The game or player ID column used in ingest and load summaries.
        select: Builds the SQL that reads the landing dataset. The result must include ``season``.
        select_served: Builds the SQL that casts serving columns back to their pre-bronze types.
    """

    sport: str
    landed: str
    source: str
    id_column: str
    select: Callable[[str], str] = _select_all
    select_served: Callable[[str], str] = _select_all

    def fetch(
        self, landing: LandingZone, seasons: Collection[int] | None = None
    ) -> DataFrame:
        """Read the given ``seasons`` (all by default), including columns not yet declared."""
        df = query(self.select, landing.read_all_columns(self.landed, seasons))
        return df if seasons is None else df.filter(df["season"].isin(list(seasons)))

    def from_landing(self, landing: LandingZone) -> DataFrame:
        return query(self.select, landing.read(self.landed))

    def served(self, lake: Lake) -> str:
        """Return a SQL subquery that reads the serving table."""
        relation = lake.serving.relation(
            f"{get_serving_schema(self.sport)}.{self.name}"
        )
        return f"({self.select_served(relation)})"

    def stored(self, lake: Lake) -> DataFrame:
        return lake.spark.sql(self.served(lake))

    def as_of(self, lake: Lake, timestamp: str) -> DataFrame:
        return self.stored(lake).filter(f"fetched_at <= {utc_timestamp(timestamp)}")


@dataclass(frozen=True, eq=False, kw_only=True)
class Model(Dataset):
    """A named dataset and the data quality tests it must pass.

    Attributes:
        key: Primary key columns, which must be unique in combination and non-null.
        not_null: Additional columns that must be non-null.
        accepted: The accepted values for each constrained column.
        control_total: A column whose sum is reported for reconciliation between layers.
    """

    key: Sequence[str] = ()
    not_null: Sequence[str] = ()
    accepted: Mapping[str, Sequence[str]] = field(default_factory=dict)
    control_total: str | None = None

    layer = ""

    @property
    def table(self) -> str:
        """The model's qualified name in the warehouse, where each layer is a schema."""
        return f"{self.layer}.{self.name}"

    def stored(self, lake: Lake) -> DataFrame:
        return lake.warehouse.read(self.table)


@dataclass(frozen=True, eq=False, kw_only=True)
class Seed(Model):
    """Manually maintained reference data, with a copy of the same name in the landing zone."""

    layer = "seed"

    def from_landing(self, landing: LandingZone) -> DataFrame:
        return landing.read(self.name)

    def as_of(self, lake: Lake, timestamp: str) -> DataFrame:
        return self.stored(lake)


@dataclass(frozen=True, eq=False, kw_only=True)
class View(Model):
    """A staging model. ``select`` builds its SQL, given one relation per feed."""

    select: Callable[..., str]
    feeds: Sequence[Feed]

    layer = "staging"

    def from_landing(self, landing: LandingZone) -> DataFrame:
        return query(self.select, *(feed.from_landing(landing) for feed in self.feeds))

    def as_of(self, lake: Lake, timestamp: str) -> DataFrame:
        return query(self.select, *(feed.as_of(lake, timestamp) for feed in self.feeds))


@dataclass(frozen=True, eq=False, kw_only=True)
class Mart(Model):
    """A dimension or fact table. ``build`` derives it, given one DataFrame per input."""

    build: Callable[..., DataFrame]
    inputs: Sequence[Dataset]

    layer = "marts"

    def from_landing(self, landing: LandingZone) -> DataFrame:
        return self.build(*(source.from_landing(landing) for source in self.inputs))

    def as_of(self, lake: Lake, timestamp: str) -> DataFrame:
        return self.build(*(source.as_of(lake, timestamp) for source in self.inputs))

    def derive(self, lake: Lake) -> DataFrame:
        """Compute the mart from the current state of its inputs."""
        return self.build(*(source.read(lake) for source in self.inputs))


@dataclass(frozen=True, eq=False, kw_only=True)
class Sport:
    """The datasets written by one sport's refresh. ``name`` is also its bronze namespace.

    Attributes:
        marts: The marts built by the sport's transform step.
        games: The mart with one row per game.
        team_seasons: The mart of team records, whose first input has one row per game.
    """

    name: str
    feeds: Sequence[Feed]
    views: Sequence[View]
    marts: Sequence[Mart]
    games: Mart
    team_seasons: Mart
    seeds: Sequence[Seed] = ()

    def __str__(self) -> str:
        return self.name

    @property
    def schema(self) -> str:
        """The sport's serving schema."""
        return get_serving_schema(self.name)
