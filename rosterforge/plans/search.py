"""Lineup search jobs: exact best lineups, evolutionary search, restarts, reports.

The evolutionary search writes every generation's population under its run
folder before starting the next, and each generation's top 100 to a report
partitioned by generation.  A stopped search continues from the last complete one.
A search run ``at_once`` writes only its first and last population.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterforge.config import list_dirs, new_run_dir, path_exists
from rosterforge.functions.draws import draw_index, uniform
from rosterforge.operators import lineups as lu
from rosterforge.operators import projections
from rosterforge.operators import search as se
from rosterforge.operators.spread import score_ranges
from rosterforge.plans.context import Inputs
from rosterforge.plans.lineups import SavedLineups
from rosterforge.plans.players import build_pool, dated_players, scores_and_projections, sync_and_write_registry, with_feed_aliases, write_projection_report
from rosterforge.sources import sinks

EVOLUTION = {"size": 10000, "generations": 50, "survival": 0.25, "mutation": 0.20, "inversion": 0.05}
DEFAULT_SEED = 20190112
REPORT_K = 100


class Stage:
    """Writes the tables of one run below its folder, each to a path of its own.

    A table whose write was stopped lacks Spark's ``_SUCCESS`` file.  When the run
    is repeated on the same folder, complete tables are read back instead of being
    made again, and the others are written anew beside what was left of them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.n = 0

    def complete(self, name: str) -> str | None:
        """The path of the table if it was written to the end."""
        for attempt in list_dirs(self.spark, f"{self.root}/{name}"):
            path = f"{self.root}/{name}/{attempt}"
            if path_exists(self.spark, f"{path}/_SUCCESS"):
                return path
        return None

    def __call__(self, df: DataFrame, name: str | None = None, partition_by: tuple[str, ...] = ()) -> DataFrame:
        self.n += name is None
        name = name or f"stages/table={self.n}"
        path = self.complete(name)
        if path is None:
            path = f"{self.root}/{name}/try={len(list_dirs(self.spark, f'{self.root}/{name}'))}"
            return sinks.write_table(df, path, partition_by)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)


def _base_groups(pool: DataFrame) -> DataFrame:
    return pool.select("slate_id").distinct().withColumn("scenario_id", F.lit(-1).cast("long"))


POOL_COLUMNS = ("slate_id", "player_id", "nickname", "position", "salary", "projected")


def staged_pool(pool: DataFrame, out_dir: str) -> DataFrame:
    """Write the pool once and read it back.

    The exact search reads the pool in every position block and bound; starting
    from the written table keeps page extraction and the feed joins from being
    planned and run again for each of them.
    """
    return sinks.write_table(pool.select(*POOL_COLUMNS), f"{out_dir}/pool")


def exact_best(pool: DataFrame, k: int, cap: int = lu.SALARY_CAP) -> DataFrame:
    """The k best lineups of each slate's pool."""
    return se.optimal_lineups(pool, ("slate_id",), k, cap)


def optimal_lineups(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k best lineups of each slate under the cap, found exactly."""
    pool = staged_pool(Inputs(spark, base_dir).pool(), new_run_dir(spark, "optimal_lineups"))
    best = exact_best(pool, k)
    return best.select("slate_id", "rank", "ids", "points", "salary")


def lineup_score_range(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """How low and how high the k best lineups of each slate may score, as their members' games varied so far."""
    out = new_run_dir(spark, "lineup_score_range")
    inp = Inputs(spark, base_dir)
    pool = staged_pool(inp.pool(), out)
    best = sinks.write_table(exact_best(pool, k).select("slate_id", "rank", "ids"), f"{out}/best")
    games = projections.game_scores(inp.season_games)
    players = dated_players(inp).join(pool.select("slate_id", "player_id", "projected"), ["slate_id", "player_id"])
    return score_ranges(best, players, games)


def leave_one_out(pool: DataFrame, out_dir: str, cap: int = lu.SALARY_CAP) -> DataFrame:
    """For each slate's best lineup and each of its players, the best lineup without that player.

    The best lineups are written before the nine searches per slate start, and
    those searches run together as one exact search grouped by
    ``(slate_id, excluded_id)``.
    """
    pool = staged_pool(pool, out_dir)
    best = exact_best(pool, 1, cap).where(F.col("rank") == 1).select("slate_id", "ids")
    best = sinks.write_table(best, f"{out_dir}/best")
    pools = se.leave_one_out_pools(pool, best)
    found = se.optimal_lineups(pools, ("slate_id", "excluded_id"), 1, cap)
    return found.where(F.col("rank") == 1).select("slate_id", "excluded_id", "ids", "points", "salary")


def leave_one_out_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return leave_one_out(Inputs(spark, base_dir).pool(), new_run_dir(spark, "leave_one_out_analysis"))


def daily_lineup_run(spark: SparkSession, base_dir: str, cap: int = lu.SALARY_CAP) -> DataFrame:
    """Sync the registry, build each slate's pool, and report each slate's best lineup.

    Writes the synced registry snapshot, the pool, the rejected players, the
    projection report and the lineup report under one run folder.
    """
    out = new_run_dir(spark, "daily_lineup_run")
    synced = sync_and_write_registry(Inputs(spark, base_dir), f"{out}/registry")
    inp = Inputs(spark, base_dir, registry_df=synced)
    pool = build_pool(inp, out)
    write_projection_report(inp, pool, out)
    best = exact_best(pool, 1, cap).where(F.col("rank") == 1)
    named = lu.slot_names(best.select("slate_id", "ids", "points", "salary"), lu.pool_lookup(pool))
    report = named.select("slate_id", *lu.SLOT_NAMES, "points", "salary")
    return sinks.write_table(report, f"{out}/lineup_report")


def daily_lineup_run_by_source(spark: SparkSession, base_dir: str, sources: tuple[str, ...] = ("model", "consensus")) -> DataFrame:
    """The daily run with other projections as the lineup score: one report of best lineups per source.

    All sources use one synced registry, whose empty feed aliases are filled and
    which is written as a new snapshot, with each source's pool and report.
    """
    out = new_run_dir(spark, "daily_lineup_run_by_source")
    synced = sync_and_write_registry(Inputs(spark, base_dir), f"{out}/synced")
    filled = with_feed_aliases(Inputs(spark, base_dir, registry_df=synced), "csv", "value")
    inp = Inputs(spark, base_dir, registry_df=sinks.write_table(filled, f"{out}/registry"))
    reports = []
    for source in sources:
        pool = build_pool(inp, f"{out}/{source}", source)
        named = lu.slot_names(exact_best(pool, 1).select("slate_id", "ids", "points", "salary"), lu.pool_lookup(pool))
        report = named.select(F.lit(source).alias("source"), "slate_id", *lu.SLOT_NAMES, "points", "salary")
        reports.append(sinks.write_table(report, f"{out}/{source}/lineup_report"))
    return reduce(DataFrame.unionByName, reports)


def lineup_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each source's best lineup really scored, next to the best lineup in hindsight.

    A player without a game that day scores nothing; slates without any game are left out.
    """
    out = new_run_dir(spark, "lineup_backtest")
    inp = Inputs(spark, base_dir)
    actual, sources = scores_and_projections(inp, out)
    actual = sinks.write_table(actual, f"{out}/actual")
    pools = [
        projections.keep_projected(projections.with_projection(inp.candidates, table, column)).withColumn("source", F.lit(source))
        for source, (table, column) in sources.items()
    ]
    pool = sinks.write_table(reduce(DataFrame.unionByName, pools), f"{out}/pools")
    best = se.optimal_lineups(pool, ("source", "slate_id"), 1).select("source", "slate_id", "ids", F.col("points").alias("projected"))
    best = sinks.write_table(best, f"{out}/lineups")
    scored = best.select("source", "slate_id", F.explode("ids").alias("player_id")).join(actual, ["slate_id", "player_id"], "left")
    sums = scored.groupBy("source", "slate_id").agg(
        F.coalesce(F.sum("actual"), F.lit(0.0)).alias("actual"), F.count("actual").cast("int").alias("played")
    )
    with_games = actual.select("slate_id").distinct()
    everyone = inp.players.select("slate_id", "player_id", "position", "salary").join(with_games, "slate_id", "left_semi")
    everyone = everyone.join(actual, ["slate_id", "player_id"], "left").withColumn("projected", F.coalesce("actual", F.lit(0.0)))
    everyone = sinks.write_table(everyone.drop("actual"), f"{out}/scores")
    hindsight = exact_best(everyone, 1).select("slate_id", F.col("points").alias("hindsight"))
    joined = best.join(sums, ["source", "slate_id"]).join(hindsight, "slate_id")
    return joined.select("slate_id", "source", "ids", "projected", "actual", "played", "hindsight")


# -- evolutionary search -----------------------------------------------------------

# A group draws at most this many lineups for each one of its first population.
SAMPLE_ATTEMPTS = 100

# Each generation's top lineups, as the search appends them.
REPORT_SCHEMA = (
    "slate_id bigint, scenario_id bigint, rank int, ids array<bigint>, points double, salary bigint, generation int"
)
SHORT_SCHEMA = "slate_id bigint, scenario_id bigint, generation int, lineups bigint"


def _short_groups(written: DataFrame, groups: DataFrame, size: int | DataFrame) -> DataFrame:
    """The ``groups`` with fewer than ``size`` lineups in ``written``, those with none included."""
    counts = written.groupBy(*se.GROUP).agg(
        F.count(F.lit(1)).alias("lineups"), F.max("generation").cast("long").alias("generation")
    )
    found = groups.select(*se.GROUP).join(counts, list(se.GROUP), "left").fillna(0, ["lineups"])
    if isinstance(size, int):
        short = found.where(F.col("lineups") < size)
    else:
        short = found.join(size.select(*se.GROUP, "size"), list(se.GROUP)).where(F.col("lineups") < F.col("size"))
    return short.select(*se.GROUP, "generation", "lineups")


def _write_step(stage: Stage, name: str, made: DataFrame, groups: DataFrame, size: int | DataFrame, generation: int | None = None) -> DataFrame:
    """Write a population; those of ``groups`` (one row each) that it leaves short of ``size`` go to the table ``short``.

    A cap may leave few valid lineups or none.  With ``generation``, only its lineups count.
    """
    written = stage(made, name)
    counted = written if generation is None else written.where(F.col("generation") == generation)
    if isinstance(size, int) and counted.where(F.col("lineup_no") == size).count() == groups.count():
        return written
    short = _short_groups(counted, groups, size)
    if not short.isEmpty():
        stage(short, f"short/step={name.rpartition('=')[2]}")
    return written


def _record_without_lineups(groups: DataFrame, present: DataFrame, stage: Stage) -> None:
    """Add groups that can't take part to the short ones, with no generation and no lineups."""
    absent = groups.select(*se.GROUP).distinct().join(present.select(*se.GROUP).distinct(), list(se.GROUP), "left_anti")
    if not absent.isEmpty():
        stage(absent.select(*se.GROUP, F.lit(None).cast("long").alias("generation"), F.lit(0).cast("long").alias("lineups")), "short/step=absent")


POPULATION = (*se.GROUP, "generation", "lineup_no", "rank", "attempts", "ids", "units", "points", "salary")


def evolve(
    pool: DataFrame,
    groups: DataFrame,
    out_dir: str,
    *,
    size: int = EVOLUTION["size"],
    generations: int = EVOLUTION["generations"],
    survival: float = EVOLUTION["survival"],
    mutation: float = EVOLUTION["mutation"],
    inversion: float = EVOLUTION["inversion"],
    seed: int = DEFAULT_SEED,
    cap: int = lu.SALARY_CAP,
    start: DataFrame | None = None,
    at_once: bool = False,
) -> DataFrame:
    """Run the evolutionary search for ``groups`` up to generation ``generations``.

    Without ``start`` every group's generation 1 is sampled.  ``start`` is a
    population to continue from (``GROUP, generation, lineup_no, ids, units,
    points, salary``), each group at its own generation.  Every step moves each
    unfinished group one generation on, so groups resumed from different
    generations advance in the same jobs.

    Below ``out_dir``, each step writes its population to ``population/step=N``
    before the next one starts, then its top 100 per group to ``report/step=N``,
    partitioned by generation.  Groups left short of ``size`` go to ``short``.
    A search that was stopped is continued by the same call on the same folder:
    it starts after the last step whose report is complete and ends with the rows
    of a search that never stopped.  Returns the report.

    ``at_once`` takes each group from its first population to the last generation
    in a single step, with the same report.  That saves the jobs of every step, but
    of a stopped search only the first population is left.
    """
    spark = pool.sparkSession
    stage = Stage(spark, out_dir)
    settings = spark.createDataFrame(
        [(size, survival, mutation, inversion, seed, cap)], "size bigint, survival double, mutation double, inversion double, seed bigint, cap bigint"
    )
    if stage(settings, "settings").collect() != settings.collect():
        raise ValueError(f"{out_dir} holds a search with other settings")
    pools = search_pools(pool, groups, stage, cap)
    present = pools if start is None else pools.join(start.select(*se.GROUP).distinct(), list(se.GROUP), "left_semi")
    _record_without_lineups(groups, present, stage)

    def record(population: DataFrame, step: int) -> None:
        top = population.where(F.col("rank") <= REPORT_K).select(
            *se.GROUP, "rank", "ids", "points", "salary", F.col("generation").cast("int").alias("generation")
        )
        stage(top, f"report/step={step:05d}", ("generation",))

    if start is None:
        sampled = se.sample_lineups(pools, size, seed, cap, attempts=size * SAMPLE_ATTEMPTS, generation=1)
        first = se.rank_population(sampled.withColumns({"generation": F.lit(1), "attempts": F.lit(None).cast("long")}))
        population = _write_step(stage, "population/step=00000", first.select(*POPULATION), pools, size)
        record(population, 0)
    else:
        start = start.join(pools.select(*se.GROUP), list(se.GROUP), "left_semi")
        start = start if "rank" in start.columns else se.rank_population(start)
        population = stage(start.withColumn("attempts", F.lit(None).cast("long")).select(*POPULATION), "population/step=00000")
    lowest = population.agg(F.min("generation")).first()[0]
    steps = max(0, generations - lowest) if lowest is not None else 0
    steps = min(steps, 1) if at_once else steps
    done = [n for n in range(1, steps + 1) if stage.complete(f"report/step={n:05d}")]
    if done:
        population = stage(population, f"population/step={done[-1]:05d}")
    for step_no in range(len(done) + 1, steps + 1):
        # Written populations are ranked, so survivors are a filter on ``rank``.
        current = population.where(F.col("generation") < generations)
        following = se.next_generation(
            current, pools, size=size, survival=survival, mutation=mutation, inversion=inversion, seed=seed, cap=cap,
            last=generations if at_once else None, leaders=REPORT_K,
        )
        population = _write_step(stage, f"population/step={step_no:05d}", following.select(*POPULATION), current.where(F.col("rank") == 1), size, generations if at_once else None)
        record(population, step_no)
    return read_report(spark, out_dir)


def read_report(spark: SparkSession, run_dir: str) -> DataFrame:
    """The top lineups of every complete step of a search (see REPORT_SCHEMA)."""
    stage = Stage(spark, run_dir)
    steps = [path for step in list_dirs(spark, f"{run_dir}/report") if (path := stage.complete(f"report/{step}"))]
    if not steps:
        return spark.createDataFrame([], REPORT_SCHEMA)
    report = spark.read.schema(REPORT_SCHEMA).option("basePath", f"{run_dir}/report").parquet(*steps)
    return report.select(*[f.name for f in T.StructType.fromDDL(REPORT_SCHEMA)])


def search_pools(pool: DataFrame, groups: DataFrame, stage: Stage, cap: int = lu.SALARY_CAP) -> DataFrame:
    """Write the pool once, then each feasible group's pool (its players as arrays, ids per position).

    Materializing here keeps every later generation from re-running the plan
    that built the pool (page extraction, joins) on each of its actions.
    """
    pool = stage(pool.select("slate_id", "player_id", "nickname", "position", "salary", "projected"))
    groups = stage(groups.select(*se.GROUP).distinct())
    feasible = se.cheapest_salary(pool, groups).where(F.col("cheapest") <= cap).select(*se.GROUP)
    return stage(se.group_pools(groups, se.slate_pools(pool)).join(feasible, list(se.GROUP), "left_semi"))


def lineup_evolution(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED, generations: int = EVOLUTION["generations"], size: int = EVOLUTION["size"]) -> DataFrame:
    """Evolutionary search per slate; each generation's top 100 as a wide report."""
    out = new_run_dir(spark, "lineup_evolution")
    pool = staged_pool(Inputs(spark, base_dir).pool(), out)
    report = evolve(pool, _base_groups(pool), out, seed=seed, generations=generations, size=size)
    named = lu.slot_names(report, lu.pool_lookup(pool))
    return named.select("slate_id", "generation", "rank", *lu.SLOT_NAMES, "points", "salary")


def saved_restart_state(saved: SavedLineups) -> tuple[DataFrame, DataFrame]:
    """Each group's highest saved generation (its valid lineups) and that generation number."""
    last = saved.inp.lineup_population.groupBy(*se.GROUP).agg(F.max("generation").alias("generation"))
    valid = saved.valid.join(last, [*se.GROUP, "generation"], "left_semi")
    state = valid.select(
        *se.GROUP, "generation", F.col("lineup_id").alias("lineup_no"), "ids", "units", "points", "salary"
    )
    return state, last


def resume_lineup_evolution(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED, generations: int = EVOLUTION["generations"], size: int = EVOLUTION["size"]) -> DataFrame:
    """Continue each saved search from its last saved generation up to ``generations``.

    Every group resumes from its own saved generation within one search, so a
    step advances all unfinished groups together.  A group without a valid
    lineup in its last saved generation has no parents and gives no rows.
    """
    saved = SavedLineups(spark, base_dir)
    pool = saved.inp.pool()
    state, last = saved_restart_state(saved)
    out = new_run_dir(spark, "resume_lineup_evolution")
    report = evolve(pool, last, out, size=size, generations=generations, seed=seed, start=state)
    return report.select(*se.GROUP, "generation", "rank", "ids", "points", "salary")


def search_gap_report(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """How far the evolutionary search's final best falls short of the exact optimum."""
    out = new_run_dir(spark, "search_gap_report")
    pool = staged_pool(Inputs(spark, base_dir).pool(), out)
    optimum = exact_best(pool, 1).where(F.col("rank") == 1).select("slate_id", F.col("units").alias("opt_units"))
    report = evolve(pool, _base_groups(pool), out, seed=seed, at_once=True)
    final = report.where((F.col("generation") == EVOLUTION["generations"]) & (F.col("rank") == 1)).select(
        "slate_id", F.round(F.col("points") * 1e6).cast("long").alias("evo_units")
    )
    joined = optimum.join(final, "slate_id", "left")
    # A slate for which the search found no lineup has no gap to state.
    gap_units = F.col("opt_units") - F.col("evo_units")
    return joined.select(
        "slate_id",
        (F.col("opt_units") / F.lit(1e6)).alias("optimum"),
        (F.col("evo_units") / F.lit(1e6)).alias("evolved"),
        (gap_units / F.lit(1e6)).alias("gap"),
        F.coalesce(gap_units == 0, F.lit(False)).alias("found"),
    )


# -- single steps over saved populations ------------------------------------------

def _saved_parents(saved: SavedLineups, rate: float = EVOLUTION["survival"]):
    """Survivors of each group's highest saved generation, ranked, with group sizes."""
    last = saved.inp.lineup_population.groupBy(*se.GROUP).agg(F.max("generation").alias("generation"))
    ranked = saved.ranked.join(last, [*se.GROUP, "generation"], "left_semi")
    sizes = saved.saved_counts.join(last, [*se.GROUP, "generation"], "left_semi")
    survivors = lu.select_survivors(ranked, sizes, ("slate_id", "scenario_id", "generation"), rate)
    return survivors, sizes, last


def sample_lineups(
    spark: SparkSession, base_dir: str, size: int = EVOLUTION["size"], seed: int = DEFAULT_SEED, attempt_limit: int | None = None
) -> DataFrame:
    """A first population per slate: the first ``size`` valid slot-by-slot draws.

    ``attempt_limit`` ends a slate's draws early; without it each slate may draw
    100 times ``size``.
    """
    pool = Inputs(spark, base_dir).pool()
    stage = Stage(spark, new_run_dir(spark, "sample_lineups"))
    pools = search_pools(pool, _base_groups(pool), stage)
    limit = size * SAMPLE_ATTEMPTS if attempt_limit is None else min(attempt_limit, size * SAMPLE_ATTEMPTS)
    sampled = se.sample_lineups(pools, size, seed, attempts=limit).withColumn("generation", F.lit(1))
    drawn = _write_step(stage, "sample", sampled, pools, size)
    return drawn.select("slate_id", "lineup_no", "ids", "points", "salary")


def crossover(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED, n: int | None = None) -> DataFrame:
    """Children of two parents drawn from each group's saved survivors."""
    saved = SavedLineups(spark, base_dir)
    survivors, sizes, _ = _saved_parents(saved)
    surv = survivors
    counts = surv.groupBy(*se.GROUP).agg(F.count(F.lit(1)).alias("n_surv"))
    counts = counts.join(sizes.select(*se.GROUP, "size"), list(se.GROUP))
    children = counts.withColumn("n", F.lit(n) if n is not None else F.col("size") - F.col("n_surv"))
    children = children.where(F.col("n") > 0).select(
        *se.GROUP, "n_surv", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n").cast("long"))).alias("child_no")
    )
    keys = ("slate_id", "scenario_id", "child_no")
    draws = children.select(
        *se.GROUP,
        "child_no",
        (draw_index(uniform(seed, "parent-a", *keys), F.col("n_surv")) + 1).alias("ra"),
        (draw_index(uniform(seed, "parent-b", *keys), F.col("n_surv")) + 1).alias("rb"),
    )
    ranked = surv.withColumn("r", F.row_number().over(Window.partitionBy(*se.GROUP).orderBy("rank")))
    a = ranked.select(*se.GROUP, F.col("r").alias("ra"), F.col("lineup_id").alias("parent_a"), F.col("ids").alias("ids_a"))
    b = ranked.select(*se.GROUP, F.col("r").alias("rb"), F.col("lineup_id").alias("parent_b"), F.col("ids").alias("ids_b"))
    bred = draws.join(a, [*se.GROUP, "ra"]).join(b, [*se.GROUP, "rb"])
    return bred.select(
        *se.GROUP, "child_no", "parent_a", "parent_b",
        se.crossover_ids(F.col("ids_a"), F.col("ids_b"), seed, keys).alias("ids"),
    )


def mutate(spark: SparkSession, base_dir: str, rate: float = EVOLUTION["mutation"], seed: int = DEFAULT_SEED) -> DataFrame:
    """Valid saved lineups with each slot redrawn from its position with chance ``rate``."""
    saved = SavedLineups(spark, base_dir)
    pools = se.slate_pools(saved.inp.pool())
    df = saved.valid.select("lineup_id", "slate_id", "ids").join(pools, "slate_id")
    keys = ("lineup_id",)
    mutated = df.select("lineup_id", F.col("ids").alias("before"), se.mutate_ids(F.col("ids"), rate, seed, keys).alias("ids"))
    changed = F.aggregate(
        F.arrays_zip("before", "ids"), F.lit(0), lambda acc, z: acc + F.when(z["before"] != z["ids"], 1).otherwise(0)
    )
    return mutated.select("lineup_id", "ids", changed.cast("int").alias("mutated"))


def invert(spark: SparkSession, base_dir: str, rate: float = EVOLUTION["inversion"], seed: int = DEFAULT_SEED) -> DataFrame:
    """Valid saved lineups with each two-slot position swapped with chance ``rate``."""
    valid = SavedLineups(spark, base_dir).valid
    return valid.select(
        "lineup_id", se.invert_ids(F.col("ids"), rate, seed, ("lineup_id",)).alias("ids"), "points", "salary"
    )


def next_generation(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED, size: int | None = None) -> DataFrame:
    """The generation after each group's latest saved one: survivors plus valid offspring.

    The new population keeps the saved size of its group unless ``size`` is given.
    """
    saved = SavedLineups(spark, base_dir)
    pool = saved.inp.pool()
    state, last = saved_restart_state(saved)
    sizes = saved.saved_counts.join(last, [*se.GROUP, "generation"], "left_semi").select(*se.GROUP, "size")
    if size is not None:
        sizes = sizes.withColumn("size", F.lit(size))
    stage = Stage(spark, new_run_dir(spark, "next_generation"))
    pools = search_pools(pool, last, stage)
    start = stage(state)
    sizes = stage(sizes)
    following = se.next_generation(
        start, pools, size=sizes, survival=EVOLUTION["survival"], mutation=EVOLUTION["mutation"], inversion=EVOLUTION["inversion"], seed=seed
    )
    written = _write_step(stage, "next", following, sizes, sizes)
    return written.select(*se.GROUP, "generation", "rank", "ids", "points", "salary")
