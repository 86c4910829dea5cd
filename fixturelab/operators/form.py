"""Point-in-time team form: each team's last games strictly before a date, per venue scope.

Every match is seen from both sides (``team_appearances``).  A *probe* is a (team, date) at which
form is wanted; its window of scope ``all``, ``home`` or ``away`` holds the team's newest ``n``
games at that venue dated strictly before the probe date, ordered by (date, match_id).

How the window is computed without a self-join and without one task per team:

1. Games and probes are placed on one timeline per team.  The timeline is cut into segments
   (calendar years by default) and the window partitions by (team, segment), so a team with a very
   long history is spread over many tasks instead of one.
2. Each segment receives a *halo*: copies of the last games before it that a window can reach.
   Halos are built from per-segment tails, so the data moved for them is bounded by 30 rows per
   (team, segment).
3. Within a segment every row knows the totals of all games before it; probes sort before games of
   their own date.  A probe's totals less those of the oldest game in its window are exactly the
   window's sums, so a row costs the same however many games a window holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCOPES = ("all", "home", "away")

# Window sizes: games in the overall window and in each venue window.
OVERALL_GAMES = 20
VENUE_GAMES = 5
# A window with fewer games than this gives no form.
MIN_GAMES = 3

_GAME_FIELDS = ("match_id", "date", "season", "div", "is_home", "goals_for", "goals_against",
                "won", "lost", "red_cards")


def yearly_segment(date: Column) -> Column:
    """Default timeline segment: the calendar year of the date."""
    return F.year(date)


def team_appearances(matches: DataFrame) -> DataFrame:
    """Two rows per match, one from each side: venue, goals for and against, win, loss, own reds.

    ``matches`` are typed matches (``match_date`` a date).  Repeats stay; nulls stay null.
    """
    ftr = F.col("full_time_result")
    home = F.struct(
        F.col("match_id"), F.col("match_date").alias("date"), F.col("season"), F.col("div"),
        F.col("home_team").alias("team"), F.col("away_team").alias("opponent"), F.lit(True).alias("is_home"),
        F.col("home_goals").alias("goals_for"), F.col("away_goals").alias("goals_against"),
        (ftr == "H").alias("won"), (ftr == "A").alias("lost"), F.col("home_reds").alias("red_cards"),
    )
    away = F.struct(
        F.col("match_id"), F.col("match_date").alias("date"), F.col("season"), F.col("div"),
        F.col("away_team").alias("team"), F.col("home_team").alias("opponent"), F.lit(False).alias("is_home"),
        F.col("away_goals").alias("goals_for"), F.col("home_goals").alias("goals_against"),
        (ftr == "A").alias("won"), (ftr == "H").alias("lost"), F.col("away_reds").alias("red_cards"),
    )
    return matches.select(F.inline(F.array(home, away)))


def history_probes(appearances: DataFrame) -> DataFrame:
    """Distinct (team, date) of dated appearances: the dates a team played."""
    return appearances.where(F.col("date").isNotNull()).select("team", "date").distinct()


def _last_games(pool: Column) -> Column:
    """Of games sorted newest first, those that some window can reach: the newest of all and of each venue."""
    newest = F.slice(pool, 1, OVERALL_GAMES)
    older = F.slice(pool, OVERALL_GAMES + 1, F.greatest(F.size(pool), F.lit(1)))

    def at_venue(is_home: bool) -> Column:
        have = F.size(F.filter(newest, lambda g: g["is_home"] == is_home))
        return F.slice(F.filter(older, lambda g: g["is_home"] == is_home), 1, F.greatest(F.lit(VENUE_GAMES) - have, F.lit(0)))

    return F.concat(newest, at_venue(True), at_venue(False))


def _halos(games: DataFrame, probe_segments: DataFrame) -> DataFrame:
    """For each (team, seg) of a probe, the last games dated before that segment."""
    newest = (Window.partitionBy("team", "seg").orderBy(F.col("date").desc(), F.col("match_id").desc())
              .rowsBetween(Window.unboundedPreceding, 0))
    at_venue = F.when(F.col("is_home"), F.count_if(F.col("is_home")).over(newest)).otherwise(
        F.count_if(~F.col("is_home")).over(newest))
    # Date and id come first, so that the games sort by them.
    game = F.struct("date", "match_id", *[c for c in _GAME_FIELDS if c not in ("date", "match_id")])
    tails = (
        games.withColumns({"__rn": F.count(F.lit(1)).over(newest), "__vn": at_venue})
        .where((F.col("__rn") <= OVERALL_GAMES) | (F.col("__vn") <= VENUE_GAMES))
        .groupBy("team", "seg").agg(F.collect_list(game).alias("tail"))
    )
    # Every earlier tail counts: a team may have had no home game for many segments.
    so_far = Window.partitionBy("team").orderBy("seg").rowsBetween(Window.unboundedPreceding, 0)
    pooled = tails.select("team", "seg", F.sort_array(F.flatten(F.collect_list("tail").over(so_far)), asc=False).alias("pool"))
    upto = pooled.select("team", "seg", _last_games(F.col("pool")).alias("upto"))
    # Carry the newest earlier game-bearing segment's games to every probe segment.
    marks = (
        probe_segments.select("team", "seg", F.lit(0).alias("__kind"))
        .unionByName(upto.select("team", "seg", F.lit(1).alias("__kind"), "upto"), allowMissingColumns=True)
    )
    carry = Window.partitionBy("team").orderBy("seg", "__kind").rowsBetween(Window.unboundedPreceding, -1)
    return (
        marks.withColumn("halo", F.last("upto", ignorenulls=True).over(carry))
        .where((F.col("__kind") == 0) & F.col("halo").isNotNull())
        .select("team", "seg", F.inline("halo"))
    )


# Counts of a window travel together in one number, each in its own bits.  They are sums of at most
# OVERALL_GAMES, and a difference of two totals is right whatever the totals themselves carry over.
_COUNTS = ("m", "wins", "losses", "gf_nulls", "ga_nulls")
_COUNT_BITS = OVERALL_GAMES.bit_length()
_TOTALS = ("counts", "gf", "ga")


def _totals_before(earlier: Window) -> list[Column]:
    """Per venue, the packed counts and goal sums of all games before a row (null for none)."""
    flags = (F.lit(True), F.col("won"), F.col("lost"), F.col("goals_for").isNull(), F.col("goals_against").isNull())
    packed = sum((F.when(flag, F.lit(1 << (_COUNT_BITS * i))).otherwise(0) for i, flag in enumerate(flags)),
                 F.lit(0)).cast("bigint")
    return [F.coalesce(F.sum(F.when((F.col("__kind") == 1) & (F.col("is_home") == is_home), value)).over(earlier), F.lit(0))
            .alias(f"__{venue}_{name}")
            for venue, is_home in (("home", True), ("away", False))
            for name, value in zip(_TOTALS, (packed, F.col("goals_for"), F.col("goals_against")))]


def _scope_stats(scope: str, ends: dict[str, Column]) -> Column:
    """The statistics of one scope's window, from the totals before the probe and before its oldest game."""
    oldest = F.col(f"__{scope}_oldest")

    def within(venue: str, name: str) -> Column:
        return F.col(f"__{venue}_{name}") - F.coalesce(oldest[f"{venue}_{name}"], F.col(f"__{venue}_{name}"))

    def count(venue: str, name: str) -> Column:
        if scope not in ("all", venue):
            return F.lit(0).cast("bigint")
        return F.shiftright(within(venue, "counts"), _COUNT_BITS * _COUNTS.index(name)).bitwiseAND(F.lit((1 << _COUNT_BITS) - 1))

    def goals(venue: str, name: str) -> Column:
        return within(venue, name) if scope in ("all", venue) else F.lit(0).cast("bigint")

    return F.struct(
        *[(count("home", c) + count("away", c)).alias(c) for c in _COUNTS],
        count("home", "m").alias("mh"), count("away", "m").alias("ma"),
        *[(goals("home", g) + goals("away", g)).alias(g) for g in ("gf", "ga")],
        *[goals(v, g).alias(f"{v[0]}{g}") for v in ("home", "away") for g in ("gf", "ga")],
        *[F.struct(end["season"].alias("season"), end["div"].alias("div")).alias(name)
          for name, end in (("oldest", oldest), ("newest", F.col(f"__{scope}_newest")))], *[c.alias(k) for k, c in ends.items()])


def window_stats(appearances: DataFrame, probes: DataFrame,
                 segment: Callable[[Column], Column] = yearly_segment, with_ids: bool = False,
                 few_dates: bool = False) -> DataFrame:
    """Raw window statistics for every probe, before validity rules.

    With ``few_dates``, for probes in few of a team's segments, only the games of those segments and
    their halos are sorted; the statistics are the same.

    Output: team, seg, date and one struct per scope (``all``, ``home``, ``away``) with m (games),
    wins, losses, mh, ma (home and away games), goal sums overall and per venue, null-goal counts,
    the season and division of the window's oldest and newest game and, with ``with_ids``, its match
    ids oldest first; then ``last_game``, the newest game at either venue.  Probes whose window is empty still get a row (m = 0).
    """
    games = (appearances.where(F.col("date").isNotNull()).select("team", *_GAME_FIELDS)
             .withColumn("seg", segment(F.col("date"))))
    probe_rows = probes.where(F.col("date").isNotNull()).select("team", "date").withColumn("seg", segment(F.col("date")))
    probe_segments = probe_rows.select("team", "seg").distinct()
    halo = _halos(games, probe_segments)
    if few_dates:
        games = games.join(probe_segments, ["team", "seg"], "left_semi")
    timeline = (
        games.unionByName(halo).withColumn("__kind", F.lit(1))
        .unionByName(probe_rows.withColumn("__kind", F.lit(0)), allowMissingColumns=True)
    )
    part = Window.partitionBy("team", "seg")
    earlier = part.orderBy("date", "__kind", "match_id").rowsBetween(Window.unboundedPreceding, -1)
    at = {"all": F.col("__kind") == 1, "home": F.col("is_home"), "away": ~F.col("is_home")}
    newest = {"all": ("season", "div", "match_id", "date", "red_cards"), "home": ("season", "div"), "away": ("season", "div")}
    totalled = timeline.select(
        "team", "seg", "date", "__kind", "match_id", "is_home", "season", "div", *_totals_before(earlier),
        *[F.last(F.when(at[s], F.struct(*newest[s])), ignorenulls=True).over(earlier).alias(f"__{s}_newest") for s in SCOPES])
    marked = totalled.withColumns({f"__{s}_mark": F.when(at[s], F.struct("season", "div", *[
        F.col(f"__{v}_{t}").alias(f"{v}_{t}") for v in ("home", "away") if s in ("all", v) for t in _TOTALS])) for s in SCOPES})
    # The window's oldest game lies n games back, or is the first one.
    over = "over (partition by team, seg order by date, __kind, match_id"
    reached = marked.withColumns({f"__{s}_oldest": F.coalesce(
        F.expr(f"lag(__{s}_mark, {OVERALL_GAMES if s == 'all' else VENUE_GAMES}) ignore nulls {over})"),
        F.first(f"__{s}_mark", ignorenulls=True).over(earlier)) for s in SCOPES})
    ids = {s: {} for s in SCOPES}
    if with_ids:
        for s in SCOPES:
            size = OVERALL_GAMES if s == "all" else VENUE_GAMES
            running = part.orderBy("date", "__kind", "match_id").rowsBetween(Window.unboundedPreceding, 0)
            reached = reached.withColumn(f"__{s}_place", F.count_if(at[s]).over(running))
            frame = part.orderBy(f"__{s}_place").rangeBetween(-(size - 1), 0)
            reached = reached.withColumn(f"__{s}_ids", F.collect_list(F.when(at[s], F.struct("date", "match_id"))).over(frame))
            ids[s] = {"ids": F.array_sort(f"__{s}_ids")["match_id"]}
    return reached.where(F.col("__kind") == 0).select("team", "seg", "date", *[_scope_stats(s, ids[s]).alias(s) for s in SCOPES],
        F.col("__all_newest").alias("last_game"))


def by_scope(stats: DataFrame) -> DataFrame:
    """``window_stats`` with one row per probe and scope."""
    return stats.select("team", "date", F.inline(F.array(*[F.struct(F.lit(s).alias("scope"), f"{s}.*") for s in SCOPES])))


# ---------------------------------------------------------------------------------------------
# Derived values.  All take the output of ``window_stats``.

def div_half_up(numerator: Column, denominator: Column) -> Column:
    """Integer ``numerator / denominator`` rounded half up for non-negative integers."""
    n, d = numerator.cast("bigint"), denominator.cast("bigint")
    return F.when(d > 0, F.floor((n * 2 + d) / (d * 2)).cast("bigint"))


def _hundredths(n: Column, d: Column) -> Column:
    return div_half_up(n * 100, d)


def division_tier(div: Column) -> Column:
    """Tier of a division code: its second character, digits by value and 'C' as 5, else null."""
    ch = F.substring(div, 2, 1)
    return F.when(ch.rlike("^[0-9]$"), ch.cast("int")).when(ch == "C", F.lit(5))


def season_span(at: str = "") -> Column:
    """1 when the newest and oldest game of the window lie in different seasons, else 0."""
    return F.when(F.col(f"{at}newest.season") != F.col(f"{at}oldest.season"), 1).otherwise(0).cast("int")


def league_change(at: str = "") -> Column:
    """0 for the same division; +1 promoted (smaller tier now), -1 otherwise; null if unreadable."""
    new_div, old_div = F.col(f"{at}newest.div"), F.col(f"{at}oldest.div")
    new_t, old_t = division_tier(new_div), division_tier(old_div)
    return (
        F.when(new_div == old_div, F.lit(0))
        .when(new_t.isNull() | old_t.isNull(), F.lit(None))
        .when(new_t < old_t, F.lit(1))
        .otherwise(F.lit(-1))
    ).cast("int")


def has_games(at: str = "") -> Column:
    return F.col(f"{at}m") >= MIN_GAMES


def overall_valid(at: str = "") -> Column:
    return has_games(at) & (F.col(f"{at}mh") >= 1) & (F.col(f"{at}ma") >= 1)


def venue_values(at: str = "") -> dict[str, Column]:
    """Venue-scope statistics: unrounded rates, half-up goal means (null with a missing count)."""
    return {
        "win_rate": F.col(f"{at}wins") / F.col(f"{at}m"),
        "loss_rate": F.col(f"{at}losses") / F.col(f"{at}m"),
        "goals_scored": F.when(F.col(f"{at}gf_nulls") == 0, _hundredths(F.col(f"{at}gf"), F.col(f"{at}m")) / 100.0),
        "goals_conceded": F.when(F.col(f"{at}ga_nulls") == 0, _hundredths(F.col(f"{at}ga"), F.col(f"{at}m")) / 100.0),
    }


def _blended(home_sum: Column, away_sum: Column, at: str) -> Column:
    mh, ma, m = F.col(f"{at}mh"), F.col(f"{at}ma"), F.col(f"{at}m")
    mixed = _hundredths(home_sum, mh) * mh + _hundredths(away_sum, ma) * ma
    return div_half_up(mixed, m) / 100.0


def overall_values(at: str = "") -> dict[str, Column]:
    """Overall statistics: half-up rates; goal means blended from the rounded venue means."""
    return {
        "win_rate": _hundredths(F.col(f"{at}wins"), F.col(f"{at}m")) / 100.0,
        "loss_rate": _hundredths(F.col(f"{at}losses"), F.col(f"{at}m")) / 100.0,
        "goals_scored": F.when(F.col(f"{at}gf_nulls") == 0, _blended(F.col(f"{at}hgf"), F.col(f"{at}agf"), at)),
        "goals_conceded": F.when(F.col(f"{at}ga_nulls") == 0, _blended(F.col(f"{at}hga"), F.col(f"{at}aga"), at)),
    }


def _scope_name() -> Column:
    """The scope as reports spell it: All, Home or Away."""
    return F.initcap("scope").alias("scope")


def recent_games(stats: DataFrame) -> DataFrame:
    """One row per (team, date, scope) with at least 3 games: count and match ids newest first."""
    return by_scope(stats).where(has_games()).select(
        "team", "date", _scope_name(), F.col("m").cast("int").alias("games"),
        F.reverse(F.col("ids")).alias("match_ids"),
    )


def season_spans(stats: DataFrame) -> DataFrame:
    return by_scope(stats).where(has_games()).select("team", "date", _scope_name(), season_span().alias("season_span"))


def league_changes(stats: DataFrame) -> DataFrame:
    return by_scope(stats).where(has_games()).select("team", "date", _scope_name(), league_change().alias("league_change"))


def venue_form(stats: DataFrame) -> DataFrame:
    v = venue_values()
    return by_scope(stats).where((F.col("scope") != "all") & has_games()).select(
        "team", "date", _scope_name(), *[c.alias(k) for k, c in v.items()])


def overall_form(stats: DataFrame) -> DataFrame:
    v = overall_values("all.")
    return stats.where(overall_valid("all.")).select(
        "team", "date", *[c.alias(k) for k, c in v.items()],
        F.col("all.mh").cast("int").alias("home_games"), F.col("all.ma").cast("int").alias("away_games"))


def _days_rested() -> Column:
    return F.when(F.col("last_game.red_cards").isNotNull(), F.datediff(F.col("date"), F.col("last_game.date"))).cast("int")


def last_game(stats: DataFrame) -> DataFrame:
    """The newest earlier game at either venue (one game is enough)."""
    return stats.where(F.col("last_game").isNotNull()).select(
        "team", "date", F.col("last_game.match_id").alias("last_match_id"),
        F.col("last_game.red_cards").alias("red_cards"), _days_rested().alias("rest_days"))


PROFILE_STATS = ("season_span", "league_change", "win_rate", "loss_rate", "goals_scored", "goals_conceded")


def form_profile(stats: DataFrame) -> DataFrame:
    """One row per probe: the six values of each scope, all null when that scope is not valid."""
    cols = []
    for scope in SCOPES:
        at = f"{scope}."
        values = overall_values(at) if scope == "all" else venue_values(at)
        valid = overall_valid(at) if scope == "all" else has_games(at)
        entries = {"season_span": season_span(at), "league_change": league_change(at), **values}
        cols += [F.when(valid, entries[k]).alias(f"{scope}_{k}") for k in PROFILE_STATS]
    return stats.select(
        "team", "seg", "date", *cols, F.col("last_game.match_id").alias("last_match_id"),
        F.col("last_game.red_cards").alias("last_red_cards"), _days_rested().alias("rest_days"))
