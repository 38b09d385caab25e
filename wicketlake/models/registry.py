"""Registry of all models and their dependencies."""

from collections import defaultdict
from collections.abc import Callable, Mapping
from concurrent.futures import Future
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from wicketlake.models import balls, documents, feed, intermediate, marts, staging
from wicketlake.models.descriptions import COLUMN_DESCRIPTIONS, TABLE_DESCRIPTIONS
from wicketlake.parallel import JobPool
from wicketlake.sources.tables import TableSource
from wicketlake.storage.scratch import materialize
from wicketlake.storage.warehouse import Layer, Warehouse


@dataclass(frozen=True)
class Model:
    """Model definition. ``derive`` takes ``inputs`` in order. Ephemeral if ``layer`` is None."""

    derive: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    layer: Layer | None = None


def _ephemeral(derive: Callable[..., DataFrame], *inputs: str) -> Model:
    return Model(derive, inputs)


def _table(layer: Layer, derive: Callable[..., DataFrame], *inputs: str) -> Model:
    return Model(derive, inputs, layer)


_staged = partial(_table, Layer.STAGING)
_intermediate = partial(_table, Layer.INTERMEDIATE)
_mart = partial(_table, Layer.ANALYTICS)

# In topological order: each model must come after its inputs.
MODELS = {
    "match_copies": _ephemeral(documents.match_copies, "raw_matches"),
    "stg_match_headers": _staged(documents.headers, "match_copies"),
    "current_headers": _ephemeral(documents.current, "stg_match_headers"),
    "current_documents": _ephemeral(documents.texts, "raw_matches", "current_headers"),
    "current_lineups": _ephemeral(
        documents.current_lineups, "raw_matches", "current_headers"
    ),
    "loaded_lineups": _ephemeral(
        documents.loaded_lineups, "raw_matches", "stg_match_headers"
    ),
    "stg_matches": _staged(staging.matches, "current_headers", "team_renames"),
    "stg_deliveries": _ephemeral(balls.deliveries, "current_documents", "team_renames"),
    "stg_dismissals": _ephemeral(balls.dismissals, "current_documents"),
    "stg_rosters": _ephemeral(staging.rosters, "current_lineups", "team_renames"),
    "stg_players": _staged(staging.players, "raw_players", "loaded_lineups"),
    "stg_teams": _staged(staging.teams, "raw_teams", "team_renames"),
    "feed_balls": _ephemeral(feed.current_balls, "raw_deliveries", "team_renames"),
    "int_match_results": _intermediate(intermediate.match_results, "stg_matches"),
    "int_match_deliveries": _intermediate(
        intermediate.flagged_deliveries, "stg_deliveries"
    ),
    "int_player_match_performance": _intermediate(
        intermediate.player_match_totals, "int_match_deliveries"
    ),
    "dim_match": _mart(marts.dim_match, "int_match_results"),
    "dim_player": _mart(marts.dim_player, "stg_players"),
    "dim_season": _mart(marts.dim_season, "int_match_results"),
    "dim_team": _mart(marts.dim_team, "stg_teams", "int_match_results"),
    "dim_venue": _mart(marts.dim_venue, "int_match_results"),
    "fact_matches": _mart(marts.fact_matches, "int_match_results"),
    "fact_deliveries": _mart(marts.fact_deliveries, "int_match_deliveries"),
    "fact_player_performance": _mart(
        marts.fact_player_performance, "int_player_match_performance"
    ),
    "fact_season_results": _mart(marts.fact_season_results, "int_match_results"),
    "bridge_match_team": _mart(marts.bridge_match_team, "int_match_results"),
    "bridge_player_match_team": _mart(marts.bridge_player_match_team, "stg_rosters"),
    "match_totals": _ephemeral(intermediate.match_totals, "fact_deliveries"),
}

# Maps each staging view to its backing model and select list.
_STAGING_VIEWS = {
    "stg_matches": ("stg_matches", "*"),
    "stg_deliveries": ("int_match_deliveries", intermediate.STAGED_BALL_COLUMNS),
    "stg_players": ("stg_players", "*"),
    "stg_teams": ("stg_teams", "*"),
}

MARTS = tuple(name for name, model in MODELS.items() if model.layer is Layer.ANALYTICS)

# Models from the raw table through to deliveries and totals. All process each match independently.
_PER_MATCH_MODELS = (
    "match_copies",
    "stg_match_headers",
    "current_headers",
    "current_documents",
    "stg_deliveries",
    "stg_dismissals",
    "int_match_deliveries",
    "int_player_match_performance",
    "fact_deliveries",
    "fact_player_performance",
    "match_totals",
)


def _materialize_to_scratch(name: str, rows: DataFrame) -> DataFrame:
    return materialize(rows, name)


class Models:
    """Resolves model names to DataFrames, e.g. ``models["fact_matches"]``.

    Models in ``built``, such as stored tables, are used as is. The rest are derived lazily from
    the input tables provided by ``source``. Reports and data tests take a ``Models`` instance, so
    the same code runs against a stored warehouse or directly against raw tables.
    """

    def __init__(
        self, source: TableSource, built: Mapping[str, DataFrame] | None = None
    ):
        self._source = source
        self._built = dict(built or {})
        self._derived: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._built:
            return self._built[name]
        if name not in self._derived:
            if model := MODELS.get(name):
                self._derived[name] = model.derive(*(self[dep] for dep in model.inputs))
            else:
                self._derived[name] = self._source(name)
        return self._derived[name]

    def of_matches(self, name: str, matches: DataFrame) -> DataFrame:
        """Filter a model to the rows whose ``match_id`` is in ``matches``.

        The IDs are materialized first so that Spark knows their actual size and broadcasts a small
        set instead of shuffling all deliveries. If deliveries are not yet flattened, the filter is
        pushed down to the raw documents, so deliveries of other matches are never parsed.
        """
        match_ids = materialize(matches.select("match_id").distinct(), "selection")

        def filter_model(model_name: str) -> DataFrame:
            if model_name == "raw_matches":
                return self[model_name].join(
                    match_ids.toDF("record_id"), "record_id", "left_semi"
                )
            if model_name in self._built or model_name not in _PER_MATCH_MODELS:
                df = self[model_name]
                has_match_id = "match_id" in df.columns
                return (
                    df.join(match_ids, "match_id", "left_semi") if has_match_id else df
                )
            return MODELS[model_name].derive(
                *map(filter_model, MODELS[model_name].inputs)
            )

        return filter_model(name)

    def using(self, **overrides: DataFrame) -> "Models":
        """Return a copy with the given models overridden. Derived models use the overrides."""
        return Models(self._source, self._built | overrides)

    def keeping(
        self,
        *names: str,
        keep: Callable[[str, DataFrame], DataFrame] = _materialize_to_scratch,
    ) -> "Models":
        """Materialize the named models with ``keep`` and reuse the results in later lookups.

        Each model starts as soon as its dependencies finish, so independent models run
        concurrently. A failure blocks only downstream models and is raised at the end.
        """

        def materialize_model(name: str, dependencies: set[Future]) -> None:
            for job in dependencies:
                job.result()
            self._built[name] = keep(name, self[name])

        jobs: dict[str, set[Future]] = defaultdict(set)
        with JobPool(self["raw_matches"].sparkSession, len(names)) as pool:
            for name, model in MODELS.items():
                deps = set().union(*(jobs[dep] for dep in model.inputs))
                jobs[name] = (
                    {pool.submit(materialize_model, name, deps)}
                    if name in names
                    else deps
                )
        for name in names:
            jobs[name].pop().result()
        return self


def store(warehouse: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Overwrite a model's table in its layer, with descriptions, and return the stored table."""
    layer = MODELS[name].layer
    description = TABLE_DESCRIPTIONS[name]
    return warehouse.replace(
        layer, table_name(name), rows, description, COLUMN_DESCRIPTIONS
    )


def table_name(model: str) -> str:
    """Return a model's table name, suffixed with ``_rows`` if a staging view has the same name."""
    return f"{model}_rows" if model in _STAGING_VIEWS else model


def register_staging_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register staging views in the catalog. They read stored tables without parsing payloads."""

    def register_view(view: str, model: str, columns: str) -> DataFrame:
        table = warehouse.qualified(MODELS[model].layer, table_name(model))
        query = f"SELECT {columns} FROM {table}"
        description = TABLE_DESCRIPTIONS[view]
        return warehouse.expose(
            Layer.STAGING, view, query, description, COLUMN_DESCRIPTIONS
        )

    return {
        view: register_view(view, *source) for view, source in _STAGING_VIEWS.items()
    }
