"""Reference SQL (DuckDB dialect) stating what the result-table jobs return.

Each constant is a complete query over the stored tables registered as views under their table
names.  They are written the naive way - inequality joins and ``row_number`` instead of running
windows - so that they check the Spark jobs by a different method.  The test suite runs them.
"""

# Typed matches: day-first dates (two-digit years 69-99 -> 19xx, 00-68 -> 20xx), whole counts.
TYPED_MATCHES_CTE = r"""
typed AS (
  SELECT match_id, div, home_team, away_team, full_time_result, season, div_name,
    CASE WHEN regexp_matches(match_date, '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4})$') THEN
      try_cast(
        lpad(CAST(CASE WHEN length(split_part(match_date, '/', 3)) = 4
                       THEN CAST(split_part(match_date, '/', 3) AS INTEGER)
                       WHEN CAST(split_part(match_date, '/', 3) AS INTEGER) >= 69
                       THEN 1900 + CAST(split_part(match_date, '/', 3) AS INTEGER)
                       ELSE 2000 + CAST(split_part(match_date, '/', 3) AS INTEGER) END AS VARCHAR), 4, '0')
        || '-' || lpad(split_part(match_date, '/', 2), 2, '0')
        || '-' || lpad(split_part(match_date, '/', 1), 2, '0') AS DATE)
    END AS match_date,
    {counts}
  FROM match_rows
)"""

COUNT_COLUMNS = ("home_goals", "away_goals", "home_shots", "away_shots", "home_shots_on_target",
                 "away_shots_on_target", "home_reds", "away_reds")


def _whole(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '^([0-9]+\\.?[0-9]*|\\.[0-9]+)$') "
            f"AND regexp_matches({c}, '^[0-9]*(\\.0*)?$') "
            f"THEN try_cast(CASE WHEN split_part({c}, '.', 1) = '' THEN '0' ELSE split_part({c}, '.', 1) END AS BIGINT) "
            f"END AS {c}")


TYPED = TYPED_MATCHES_CTE.replace("{counts}", ",\n    ".join(_whole(c) for c in COUNT_COLUMNS))

PARSE_MATCH_DATES_SQL = "WITH " + TYPED + """
SELECT r.match_id, r.match_date, t.match_date AS date
FROM match_rows r POSITIONAL JOIN typed t"""

CAST_MATCH_COUNTS_SQL = "WITH " + TYPED + """
SELECT match_id, """ + ", ".join(COUNT_COLUMNS) + " FROM typed"

APPEARANCES_CTE = TYPED + """,
apps AS (
  SELECT match_id, match_date AS d, season, div, home_team AS team, TRUE AS is_home,
         home_goals AS gf, away_goals AS ga, full_time_result = 'H' AS won, full_time_result = 'A' AS lost,
         home_reds AS reds
  FROM typed WHERE match_date IS NOT NULL
  UNION ALL
  SELECT match_id, match_date, season, div, away_team, FALSE, away_goals, home_goals,
         full_time_result = 'A', full_time_result = 'H', away_reds
  FROM typed WHERE match_date IS NOT NULL
),
probes AS (SELECT DISTINCT team, d FROM apps),
scopes AS (SELECT * FROM (VALUES ('all', 20), ('home', 5), ('away', 5)) s(scope, n)),
ranked AS (
  SELECT p.team, p.d AS date, s.scope, a.*  EXCLUDE (team, d), a.d AS gd,
         row_number() OVER (PARTITION BY p.team, p.d, s.scope ORDER BY a.d DESC, a.match_id DESC) AS rn,
         s.n
  FROM probes p
  JOIN apps a ON a.team = p.team AND a.d < p.d
  JOIN scopes s ON s.scope = 'all' OR (s.scope = 'home') = a.is_home
),
win AS (SELECT * FROM ranked WHERE rn <= n)"""

RECENT_GAMES_SQL = "WITH " + APPEARANCES_CTE + """
SELECT team, date, upper(win.scope[1]) || win.scope[2:] AS scope, CAST(count(*) AS INTEGER) AS games,
       list(match_id ORDER BY gd DESC, match_id DESC) AS match_ids
FROM win GROUP BY team, date, win.scope HAVING count(*) >= 3"""

# Dictionary keys that are columns of match_rows, with bookmaker, outcome and line number.
ODDS_LONG_CTE = r"""
dict AS (
  SELECT line_no, split_part(line, ' = ', 1) AS col,
         upper(regexp_extract(split_part(line, ' = ', 1), '^odds_(.*)_[^_]*$', 1)) AS bookmaker,
         upper(right(split_part(line, ' = ', 1), 1)) AS outcome
  FROM odds_dictionary WHERE contains(line, ' = ')
),
cols AS (SELECT column_name AS col FROM information_schema.columns WHERE table_name = 'match_rows'),
present AS (SELECT d.* FROM dict d JOIN cols c USING (col)),
wide AS (SELECT match_id, COALESCE(COLUMNS('^odds_'), '<null>') FROM match_rows),
long_raw AS (UNPIVOT wide ON COLUMNS('^odds_') INTO NAME col VALUE v),
long AS (SELECT match_id, col, NULLIF(v, '<null>') AS v FROM long_raw),
coverage AS (
  SELECT p.col AS column_name, p.bookmaker, p.outcome,
         CAST(count(*) FILTER (WHERE l.v IS NULL) AS BIGINT) AS nulls,
         CAST(count(*) AS BIGINT) AS row_count, p.line_no
  FROM present p JOIN long l USING (col)
  GROUP BY p.col, p.bookmaker, p.outcome, p.line_no
),
usable AS (
  SELECT bookmaker,
         max(nulls) FILTER (WHERE outcome = 'H') AS home_nulls,
         min(line_no) FILTER (WHERE outcome = 'H') AS home_line,
         max(column_name) FILTER (WHERE outcome = 'H') AS hcol,
         max(column_name) FILTER (WHERE outcome = 'D') AS dcol,
         max(column_name) FILTER (WHERE outcome = 'A') AS acol
  FROM coverage GROUP BY bookmaker
  HAVING hcol IS NOT NULL AND dcol IS NOT NULL AND acol IS NOT NULL
),
priority AS (
  SELECT *, CAST(row_number() OVER (ORDER BY home_nulls, home_line) AS INTEGER) AS priority FROM usable
),
one_row AS (SELECT * FROM match_rows QUALIFY row_number() OVER (PARTITION BY match_id) = 1),
one_wide AS (SELECT match_id, COALESCE(COLUMNS('^odds_'), '<null>') FROM one_row),
one_raw AS (UNPIVOT one_wide ON COLUMNS('^odds_') INTO NAME col VALUE v),
one_long AS (SELECT match_id, col, NULLIF(v, '<null>') AS v FROM one_raw),
triples AS (
  SELECT l.match_id, p.bookmaker, p.priority, p.hcol, p.dcol, p.acol,
         max(l.v) FILTER (WHERE l.col = p.hcol) AS hs,
         max(l.v) FILTER (WHERE l.col = p.dcol) AS ds,
         max(l.v) FILTER (WHERE l.col = p.acol) AS as_
  FROM one_long l JOIN priority p ON l.col IN (p.hcol, p.dcol, p.acol)
  GROUP BY ALL
),
quotes AS (
  SELECT match_id, bookmaker, priority, hcol, dcol, acol,
         CAST(hs AS DOUBLE) AS h, TRY_CAST(ds AS DOUBLE) AS d, TRY_CAST(as_ AS DOUBLE) AS a,
         CAST(CAST(hs AS DECIMAL(20,10)) * 10000000000 AS HUGEINT) AS hu,
         CAST(CAST(ds AS DECIMAL(20,10)) * 10000000000 AS HUGEINT) AS du,
         CAST(CAST(as_ AS DECIMAL(20,10)) * 10000000000 AS HUGEINT) AS au
  FROM triples
  WHERE regexp_full_match(hs, '([0-9]+\.?[0-9]*|\.[0-9]+)')
    AND (ds IS NULL OR regexp_full_match(ds, '([0-9]+\.?[0-9]*|\.[0-9]+)'))
    AND (as_ IS NULL OR regexp_full_match(as_, '([0-9]+\.?[0-9]*|\.[0-9]+)'))
),
summary AS (
  SELECT m.match_id,
    (2 * sum(q.hu) + count(q.hu) * 100000000) // (2 * count(q.hu) * 100000000) / 100.0 AS AVG_BETH,
    (2 * sum(q.du) + count(q.du) * 100000000) // (2 * count(q.du) * 100000000) / 100.0 AS AVG_BETD,
    (2 * sum(q.au) + count(q.au) * 100000000) // (2 * count(q.au) * 100000000) / 100.0 AS AVG_BETA,
    max(q.h) AS MAX_BETH, max(q.d) AS MAX_BETD, max(q.a) AS MAX_BETA,
    first(q.hcol ORDER BY q.h DESC NULLS LAST, q.priority) FILTER (WHERE q.h IS NOT NULL) AS MAX_BETH_COMP,
    first(q.dcol ORDER BY q.d DESC NULLS LAST, q.priority) FILTER (WHERE q.d IS NOT NULL) AS MAX_BETD_COMP,
    first(q.acol ORDER BY q.a DESC NULLS LAST, q.priority) FILTER (WHERE q.a IS NOT NULL) AS MAX_BETA_COMP
  FROM (SELECT DISTINCT match_id FROM match_rows) m LEFT JOIN quotes q USING (match_id)
  GROUP BY m.match_id
)"""

ODDS_COVERAGE_SQL = "WITH " + ODDS_LONG_CTE + "\nSELECT * FROM coverage"

BOOKMAKER_PRIORITY_SQL = "WITH " + ODDS_LONG_CTE + "\nSELECT bookmaker, CAST(home_nulls AS BIGINT) AS home_nulls, priority FROM priority"

MATCH_QUOTES_SQL = "WITH " + ODDS_LONG_CTE + "\nSELECT match_id, bookmaker, priority, h, d, a FROM quotes"

AVERAGE_ODDS_SQL = "WITH " + ODDS_LONG_CTE + "\nSELECT match_id, AVG_BETH, AVG_BETD, AVG_BETA FROM summary"

BEST_ODDS_SQL = ("WITH " + ODDS_LONG_CTE + "\nSELECT match_id, MAX_BETH, MAX_BETD, MAX_BETA, "
                 "MAX_BETH_COMP, MAX_BETD_COMP, MAX_BETA_COMP FROM summary")

CLEAN_MATCHES_SQL = "WITH " + TYPED + ", " + ODDS_LONG_CTE + """
SELECT t.match_id, t.div, t.match_date, t.home_team, t.away_team, t.home_goals, t.away_goals, t.full_time_result,
       t.home_shots, t.away_shots, t.home_shots_on_target, t.away_shots_on_target, t.home_reds, t.away_reds,
       t.div_name, t.season, s.AVG_BETH, s.AVG_BETD, s.AVG_BETA, s.MAX_BETH, s.MAX_BETD, s.MAX_BETA,
       s.MAX_BETH_COMP, s.MAX_BETD_COMP, s.MAX_BETA_COMP
FROM typed t JOIN summary s USING (match_id)"""

ENCODE_OUTCOME_SQL = """
SELECT match_id, full_time_result,
       CAST(CASE full_time_result WHEN 'A' THEN 0 WHEN 'D' THEN 1 WHEN 'H' THEN 2 END AS INTEGER) AS label
FROM match_rows"""

# Window aggregates per (team, date, scope) from the naive ranked window.
WINDOW_AGG_CTE = APPEARANCES_CTE + """,
agg AS (
  SELECT team, date, scope, count(*) AS m,
         count(*) FILTER (WHERE won) AS wins, count(*) FILTER (WHERE lost) AS losses,
         count(*) FILTER (WHERE is_home) AS mh, count(*) FILTER (WHERE NOT is_home) AS ma,
         sum(gf) AS gf, sum(ga) AS ga, count(gf) AS gf_n, count(ga) AS ga_n,
         sum(gf) FILTER (WHERE is_home) AS hgf, sum(ga) FILTER (WHERE is_home) AS hga,
         sum(gf) FILTER (WHERE NOT is_home) AS agf, sum(ga) FILTER (WHERE NOT is_home) AS aga,
         max_by(season, (gd, match_id)) AS new_season, min_by(season, (gd, match_id)) AS old_season,
         max_by(div, (gd, match_id)) AS new_div, min_by(div, (gd, match_id)) AS old_div
  FROM win GROUP BY team, date, scope
),
tiers AS (
  SELECT *,
    CASE WHEN regexp_full_match(substr(new_div, 2, 1), '[0-9]') THEN CAST(substr(new_div, 2, 1) AS INTEGER)
         WHEN substr(new_div, 2, 1) = 'C' THEN 5 END AS new_tier,
    CASE WHEN regexp_full_match(substr(old_div, 2, 1), '[0-9]') THEN CAST(substr(old_div, 2, 1) AS INTEGER)
         WHEN substr(old_div, 2, 1) = 'C' THEN 5 END AS old_tier
  FROM agg
),
vals AS (
  SELECT team, date, scope, m, mh, ma,
    CAST(CASE WHEN new_season <> old_season THEN 1 ELSE 0 END AS INTEGER) AS season_span,
    CAST(CASE WHEN new_div = old_div THEN 0 WHEN new_tier IS NULL OR old_tier IS NULL THEN NULL
              WHEN new_tier < old_tier THEN 1 ELSE -1 END AS INTEGER) AS league_change,
    CASE WHEN scope = 'all' THEN ((200 * wins + m) // (2 * m)) / 100.0 ELSE wins / m END AS win_rate,
    CASE WHEN scope = 'all' THEN ((200 * losses + m) // (2 * m)) / 100.0 ELSE losses / m END AS loss_rate,
    CASE WHEN gf_n < m THEN NULL
         WHEN scope <> 'all' THEN ((200 * gf + m) // (2 * m)) / 100.0
         ELSE ((2 * (((200 * coalesce(hgf, 0) + mh) // (2 * mh)) * mh + ((200 * coalesce(agf, 0) + ma) // (2 * ma)) * ma) + m)
               // (2 * m)) / 100.0 END AS goals_scored,
    CASE WHEN ga_n < m THEN NULL
         WHEN scope <> 'all' THEN ((200 * ga + m) // (2 * m)) / 100.0
         ELSE ((2 * (((200 * coalesce(hga, 0) + mh) // (2 * mh)) * mh + ((200 * coalesce(aga, 0) + ma) // (2 * ma)) * ma) + m)
               // (2 * m)) / 100.0 END AS goals_conceded
  FROM tiers WHERE m >= 3
)"""

SEASON_SPAN_SQL = "WITH " + WINDOW_AGG_CTE + "\nSELECT team, date, upper(scope[1]) || scope[2:] AS scope, season_span FROM vals"

LEAGUE_CHANGE_SQL = "WITH " + WINDOW_AGG_CTE + "\nSELECT team, date, upper(scope[1]) || scope[2:] AS scope, league_change FROM vals"

VENUE_FORM_SQL = ("WITH " + WINDOW_AGG_CTE + "\nSELECT team, date, upper(scope[1]) || scope[2:] AS scope, win_rate, loss_rate, goals_scored, "
                  "goals_conceded FROM vals WHERE scope <> 'all'")

OVERALL_FORM_SQL = ("WITH " + WINDOW_AGG_CTE + "\nSELECT team, date, win_rate, loss_rate, goals_scored, goals_conceded, "
                    "CAST(mh AS INTEGER) AS home_games, CAST(ma AS INTEGER) AS away_games "
                    "FROM vals WHERE scope = 'all' AND mh >= 1 AND ma >= 1")

FORM_PROFILE_SQL = "WITH " + WINDOW_AGG_CTE + """,
valid AS (SELECT * FROM vals WHERE scope <> 'all' OR (mh >= 1 AND ma >= 1))
SELECT p.team, p.d AS date,
  a.season_span, a.league_change, a.win_rate, a.loss_rate, a.goals_scored, a.goals_conceded,
  h.season_span, h.league_change, h.win_rate, h.loss_rate, h.goals_scored, h.goals_conceded,
  w.season_span, w.league_change, w.win_rate, w.loss_rate, w.goals_scored, w.goals_conceded
FROM probes p
LEFT JOIN valid a ON a.team = p.team AND a.date = p.d AND a.scope = 'all'
LEFT JOIN valid h ON h.team = p.team AND h.date = p.d AND h.scope = 'home'
LEFT JOIN valid w ON w.team = p.team AND w.date = p.d AND w.scope = 'away'"""

LAST_GAME_CTE = APPEARANCES_CTE + """,
last_game AS (
  SELECT p.team, p.d AS date, a.match_id AS last_match_id, a.reds AS red_cards, a.d AS last_date
  FROM probes p JOIN apps a ON a.team = p.team AND a.d < p.d
  QUALIFY row_number() OVER (PARTITION BY p.team, p.d ORDER BY a.d DESC, a.match_id DESC) = 1
)"""

LAST_MATCH_RED_CARDS_SQL = "WITH " + LAST_GAME_CTE + "\nSELECT team, date, last_match_id, red_cards FROM last_game"

REST_DAYS_SQL = ("WITH " + LAST_GAME_CTE + "\nSELECT team, date, CAST(CASE WHEN red_cards IS NOT NULL "
                 "THEN date_diff('day', last_date, date) END AS INTEGER) AS rest_days FROM last_game")

TEAM_APPEARANCES_SQL = "WITH " + TYPED + """
SELECT match_id, match_date AS date, season, div, home_team AS team, away_team AS opponent, TRUE AS is_home,
       home_goals AS goals_for, away_goals AS goals_against,
       full_time_result = 'H' AS won, full_time_result = 'A' AS lost, home_reds AS red_cards FROM typed
UNION ALL
SELECT match_id, match_date, season, div, away_team, home_team, FALSE, away_goals, home_goals,
       full_time_result = 'A', full_time_result = 'H', away_reds FROM typed"""

# Latest usable score per (match, version) joined to the match's result and best odds.
PICKS_CTE = TYPED + ", " + ODDS_LONG_CTE + r""",
latest AS (
  SELECT * FROM model_scores
  QUALIFY row_number() OVER (PARTITION BY match_id, model_version ORDER BY scored_at DESC, score_id DESC) = 1
),
scored AS (
  SELECT l.model_version, l.match_id, l.p_home, l.p_draw, l.p_away, t.full_time_result, t.match_date,
         t.home_team, t.away_team, t.div, t.season, s.*  EXCLUDE (match_id)
  FROM latest l
  JOIN (SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY match_id) = 1) t USING (match_id)
  JOIN summary s USING (match_id)
  WHERE l.p_home IS NOT NULL AND l.p_draw IS NOT NULL AND l.p_away IS NOT NULL
),
picked AS (
  SELECT *,
    CASE WHEN p_away >= p_draw AND p_away >= p_home THEN 'A' WHEN p_draw >= p_home THEN 'D' ELSE 'H' END AS pick
  FROM scored
),
priced AS (
  SELECT *,
    CASE pick WHEN 'H' THEN p_home WHEN 'D' THEN p_draw ELSE p_away END AS probability,
    CASE pick WHEN 'H' THEN MAX_BETH WHEN 'D' THEN MAX_BETD ELSE MAX_BETA END AS price,
    CASE pick WHEN 'H' THEN MAX_BETH_COMP WHEN 'D' THEN MAX_BETD_COMP ELSE MAX_BETA_COMP END AS comp
  FROM picked
),
ev AS (SELECT *, round(probability * price - 1, 9) AS ev FROM priced),
bets AS (
  SELECT *, CASE WHEN pick = full_time_result THEN price - 1 ELSE -1.0 END AS profit
  FROM ev WHERE full_time_result IS NOT NULL AND price IS NOT NULL
)"""

EXPECTED_VALUE_SQL = "WITH " + PICKS_CTE + "\nSELECT model_version, match_id, pick, probability, price, ev FROM ev"

BET_PROFIT_SQL = ("WITH " + PICKS_CTE + "\nSELECT model_version, match_id, pick, full_time_result, price, ev, profit "
                  "FROM bets")

VALUE_BETS_SQL = ("WITH " + PICKS_CTE + "\nSELECT model_version, match_id, pick, full_time_result, price, ev, profit "
                  "FROM bets WHERE ev >= 0")

TOP_EV_BETS_SQL = "WITH " + PICKS_CTE + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY ev DESC) AS rn FROM bets),
cuts AS (SELECT model_version, coalesce(min(ev) FILTER (WHERE rn = 10), min(ev)) AS cut FROM ranked GROUP BY 1)
SELECT b.model_version, b.match_id, b.pick, b.full_time_result, b.price, b.ev, b.profit
FROM bets b JOIN cuts c USING (model_version) WHERE b.ev >= c.cut"""

BACKTEST_SUMMARY_SQL = "WITH " + PICKS_CTE + """
SELECT v.model_version, CAST(count(b.profit) AS BIGINT) AS bets,
       CAST(avg(CAST(b.profit AS DECIMAL(38,12))) AS DOUBLE) AS mean_profit,
       coalesce(CAST(sum(CAST(b.profit AS DECIMAL(38,12))) AS DOUBLE), 0.0) AS total_profit
FROM (SELECT DISTINCT model_version FROM ev) v LEFT JOIN bets b USING (model_version)
GROUP BY v.model_version"""

BACKTEST_REPORT_SQL = "WITH " + PICKS_CTE + """,
strategies AS (SELECT DISTINCT model_version, s.strategy FROM bets, (VALUES ('all'), ('ev_0.05')) s(strategy))
SELECT s.model_version, s.strategy, CAST(count(b.profit) AS BIGINT) AS bets,
       CAST(avg(CAST(b.profit AS DECIMAL(38,12))) AS DOUBLE) AS mean_profit,
       coalesce(CAST(sum(CAST(b.profit AS DECIMAL(38,12))) * 10 AS DOUBLE), 0.0) AS total_profit
FROM strategies s LEFT JOIN bets b
  ON b.model_version = s.model_version AND (s.strategy = 'all' OR b.ev >= 0.05)
GROUP BY s.model_version, s.strategy"""

BACKTEST_BREAKDOWN_SQL = "WITH " + PICKS_CTE + """
SELECT model_version, div, season, CAST(count(*) AS BIGINT) AS matches, CAST(count(*) AS BIGINT) AS bets,
       CAST(count(*) FILTER (WHERE pick = full_time_result) AS BIGINT) AS wins,
       CAST(avg(CAST(profit AS DECIMAL(38,12))) AS DOUBLE) AS mean_profit,
       CAST(sum(CAST(profit AS DECIMAL(38,12))) AS DOUBLE) AS total_profit,
       CAST(avg(CAST(ev AS DECIMAL(38,12))) AS DOUBLE) AS mean_ev
FROM bets GROUP BY model_version, div, season"""

BOOKMAKER_NAMES_CTE = r"""
names AS (
  SELECT split_part(line, ' = ', 1) AS col,
         regexp_extract(substr(line, strpos(line, ' = ') + 3), '^(.*) home win odds$', 1) AS nm
  FROM odds_dictionary WHERE contains(line, ' = ') AND ends_with(line, ' home win odds')
),
book_names AS (
  SELECT p.bookmaker AS code, coalesce(max(n.nm), p.bookmaker) AS name
  FROM priority p LEFT JOIN names n ON n.col = p.hcol GROUP BY p.bookmaker
)"""

PICK_BEST_PRICE_SQL = "WITH " + PICKS_CTE + ", " + BOOKMAKER_NAMES_CTE + """
SELECT e.model_version, e.match_id, e.pick, e.price,
       CASE WHEN e.price IS NOT NULL THEN upper(regexp_extract(e.comp, '^odds_(.*)_[^_]*$', 1)) END AS bookmaker_code,
       CASE WHEN e.price IS NOT NULL THEN coalesce(bn.name, upper(regexp_extract(e.comp, '^odds_(.*)_[^_]*$', 1))) END
         AS bookmaker_name
FROM ev e LEFT JOIN book_names bn ON bn.code = upper(regexp_extract(e.comp, '^odds_(.*)_[^_]*$', 1))"""

DECODE_LABELS_SQL = "WITH " + ODDS_LONG_CTE + ", " + BOOKMAKER_NAMES_CTE + """,
codes AS (SELECT div AS code FROM match_rows UNION SELECT div FROM fixture_rows)
SELECT 'result' AS kind, code, name FROM (VALUES ('H', 'Home Win'), ('D', 'Draw'), ('A', 'Away Win')) r(code, name)
UNION ALL
SELECT 'division', c.code, coalesce(d.div_name, c.code) FROM codes c LEFT JOIN divisions d ON d.div = c.code
UNION ALL
SELECT 'bookmaker', code, name FROM book_names"""

CLASSIFICATION_REPORT_SQL = "WITH " + PICKS_CTE + """,
rows AS (SELECT model_version, full_time_result AS actual, pick AS predicted FROM ev WHERE full_time_result IS NOT NULL),
labels AS (SELECT * FROM (VALUES ('A'), ('D'), ('H')) l(label)),
per AS (
  SELECT r.model_version, l.label,
         count(*) FILTER (WHERE r.actual = l.label AND r.predicted = l.label) AS tp,
         count(*) FILTER (WHERE r.predicted = l.label) AS pred,
         count(*) FILTER (WHERE r.actual = l.label) AS support,
         count(*) AS total
  FROM rows r, labels l GROUP BY r.model_version, l.label
),
m AS (
  SELECT *, CASE WHEN pred > 0 THEN tp / pred ELSE 0.0 END AS precision,
            CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall FROM per
),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM m)
SELECT model_version, label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT model_version, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM f GROUP BY 1
UNION ALL
SELECT model_version, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM f GROUP BY 1
UNION ALL
SELECT model_version, 'accuracy', NULL, NULL, sum(tp) / max(total), CAST(max(total) AS BIGINT) FROM f GROUP BY 1"""

FIXTURE_ODDS_UPSERT_SQL = """
SELECT * FROM fixture_rows
QUALIFY row_number() OVER (PARTITION BY div, match_date, home_team, away_team ORDER BY listed_at DESC, fixture_id DESC) = 1"""

FIXTURES_IN_DIVISIONS_SQL = """
SELECT * FROM fixture_rows WHERE div IN (SELECT div FROM divisions WHERE country IN ('Eastmarch'))"""

UPCOMING_FIXTURES_SQL = r"""
WITH f AS (
  SELECT *,
    CASE WHEN regexp_matches(match_date, '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4})$') THEN
      try_cast(
        lpad(CAST(CASE WHEN length(split_part(match_date, '/', 3)) = 4
                       THEN CAST(split_part(match_date, '/', 3) AS INTEGER)
                       WHEN CAST(split_part(match_date, '/', 3) AS INTEGER) >= 69
                       THEN 1900 + CAST(split_part(match_date, '/', 3) AS INTEGER)
                       ELSE 2000 + CAST(split_part(match_date, '/', 3) AS INTEGER) END AS VARCHAR), 4, '0')
        || '-' || lpad(split_part(match_date, '/', 2), 2, '0')
        || '-' || lpad(split_part(match_date, '/', 1), 2, '0') AS DATE)
    END AS date
  FROM fixture_rows
)
SELECT * FROM f WHERE date >= DATE '2026-01-05'"""

TEAM_LOCATIONS_CTE = """
teams AS (SELECT home_team AS team FROM match_rows UNION SELECT away_team FROM match_rows),
located AS (
  SELECT t.team, tp.place, p.lat, p.lon
  FROM teams t LEFT JOIN team_places tp ON tp.team = t.team LEFT JOIN places p ON p.place = tp.place
)"""

TEAM_LOCATIONS_SQL = "WITH " + TEAM_LOCATIONS_CTE + "\nSELECT team, place, lat, lon FROM located"

TRAVEL_DISTANCE_SQL = "WITH " + TEAM_LOCATIONS_CTE + """,
pairs AS (SELECT DISTINCT home_team, away_team FROM match_rows)
SELECT p.home_team, p.away_team,
  2 * 6371.009 * atan2(
    sqrt(pow(sin(radians(a.lat - h.lat) / 2), 2) + cos(radians(h.lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lon - h.lon) / 2), 2)),
    sqrt(1 - (pow(sin(radians(a.lat - h.lat) / 2), 2) + cos(radians(h.lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lon - h.lon) / 2), 2)))
  ) AS km
FROM pairs p LEFT JOIN located h ON h.team = p.home_team LEFT JOIN located a ON a.team = p.away_team"""

EMPTY_COLUMNS_PER_FILE_SQL = """
WITH wide AS (
  SELECT source_file, COLUMNS(lambda c: c NOT IN ('match_id', 'source_file', 'div', 'div_name', 'season',
                               'ingested_at'))::VARCHAR IS NOT NULL
  FROM match_rows
),
long AS (UNPIVOT wide ON COLUMNS(* EXCLUDE (source_file)) INTO NAME column_name VALUE filled)
SELECT source_file, column_name FROM long GROUP BY source_file, column_name HAVING NOT bool_or(filled)"""

STREAM_TEAM_FORM_SQL = "WITH " + APPEARANCES_CTE + """,
top AS (SELECT * FROM apps QUALIFY row_number() OVER (PARTITION BY team ORDER BY d DESC, match_id DESC) <= 20),
agg AS (
  SELECT team, count(*) AS games, count(*) FILTER (WHERE won) AS wins, count(*) FILTER (WHERE lost) AS losses,
         CASE WHEN count(gf) = count(*) THEN sum(gf) END AS goals_for,
         CASE WHEN count(ga) = count(*) THEN sum(ga) END AS goals_against, max(d) AS last_date
  FROM top GROUP BY team
)
SELECT team, CAST(games AS INTEGER) AS games, CAST(wins AS INTEGER) AS wins, CAST(losses AS INTEGER) AS losses,
       ((200 * wins + games) // (2 * games)) / 100.0 AS win_rate,
       ((200 * losses + games) // (2 * games)) / 100.0 AS loss_rate,
       CAST(goals_for AS BIGINT) AS goals_for, CAST(goals_against AS BIGINT) AS goals_against, last_date
FROM agg"""

STREAM_FIXTURE_UPSERT_SQL = FIXTURE_ODDS_UPSERT_SQL

PARTITIONED_SINK_SQL = ("WITH clean AS (" + CLEAN_MATCHES_SQL.replace("WITH ", "WITH ", 1) + ")\n"
                        "SELECT c.*, d.country FROM clean c LEFT JOIN divisions d USING (div)")

CSV_EXPORT_SQL = CLEAN_MATCHES_SQL

DATED_GAMES_CTE = TYPED + """,
games AS (
  SELECT DISTINCT match_id, div, season, match_date AS date, home_team, away_team, home_goals, away_goals, full_time_result
  FROM typed WHERE match_date IS NOT NULL
)"""

LEAGUE_POSITIONS_SQL = "WITH " + DATED_GAMES_CTE + """,
sides AS (
  SELECT div, season, date, home_team AS team, home_goals AS gf, away_goals AS ga, full_time_result = 'H' AS won, full_time_result
  FROM games
  UNION ALL
  SELECT div, season, date, away_team, away_goals, home_goals, full_time_result = 'A', full_time_result FROM games
),
counted AS (SELECT * FROM sides WHERE full_time_result IN ('H', 'D', 'A') AND gf IS NOT NULL AND ga IS NOT NULL),
days AS (SELECT DISTINCT div, season, date FROM sides),
tables AS (
  SELECT d.div, d.season, d.date, c.team, count(*) AS played,
         sum(CASE WHEN won THEN 3 WHEN full_time_result = 'D' THEN 1 ELSE 0 END) AS points, sum(gf - ga) AS gd, sum(gf) AS gf
  FROM days d JOIN counted c ON c.div = d.div AND c.season = d.season AND c.date < d.date
  GROUP BY d.div, d.season, d.date, c.team
),
placed AS (SELECT *, rank() OVER (PARTITION BY div, season, date ORDER BY points DESC, gd DESC, gf DESC) AS position FROM tables),
answers AS (
  SELECT s.div, s.season, s.team, s.date, coalesce(p.played, 0) AS played, coalesce(p.points, 0) AS points,
         coalesce(p.gd, 0) AS goal_difference, p.position
  FROM (SELECT DISTINCT div, season, team, date FROM sides) s LEFT JOIN placed p USING (div, season, team, date)
)
SELECT div, season, team, date, CAST(played AS BIGINT), CAST(points AS BIGINT), CAST(goal_difference AS BIGINT),
       CAST(position AS INTEGER),
       CAST(lag(position) OVER (PARTITION BY div, season, team ORDER BY date) - position AS INTEGER) AS change
FROM answers"""

HEAD_TO_HEAD_SQL = "WITH " + DATED_GAMES_CTE + """,
met AS (SELECT *, CASE full_time_result WHEN 'H' THEN home_team WHEN 'A' THEN away_team END AS winner
        FROM games WHERE full_time_result IN ('H', 'D', 'A'))
SELECT g.match_id, g.date, g.home_team, g.away_team, count(m.match_id) AS meetings,
       count(*) FILTER (WHERE m.winner = g.home_team) AS home_wins,
       count(*) FILTER (WHERE m.full_time_result = 'D') AS draws,
       count(*) FILTER (WHERE m.winner = g.away_team) AS away_wins, max(m.date) AS last_meeting
FROM games g LEFT JOIN met m ON m.date < g.date
  AND least(m.home_team, m.away_team) = least(g.home_team, g.away_team)
  AND greatest(m.home_team, m.away_team) = greatest(g.home_team, g.away_team)
GROUP BY g.match_id, g.date, g.home_team, g.away_team"""

CALIBRATION_REPORT_SQL = "WITH " + PICKS_CTE + """,
rated AS (SELECT *, 1 / AVG_BETH + 1 / AVG_BETD + 1 / AVG_BETA AS whole FROM ev
          WHERE full_time_result IS NOT NULL AND AVG_BETH > 0 AND AVG_BETD > 0 AND AVG_BETA > 0),
cases AS (
  SELECT model_version, 'model' AS source, p_home AS p, full_time_result = 'H' AS hit FROM rated
  UNION ALL SELECT model_version, 'model', p_draw, full_time_result = 'D' FROM rated
  UNION ALL SELECT model_version, 'model', p_away, full_time_result = 'A' FROM rated
  UNION ALL SELECT model_version, 'market', 1 / AVG_BETH / whole, full_time_result = 'H' FROM rated
  UNION ALL SELECT model_version, 'market', 1 / AVG_BETD / whole, full_time_result = 'D' FROM rated
  UNION ALL SELECT model_version, 'market', 1 / AVG_BETA / whole, full_time_result = 'A' FROM rated
)
SELECT model_version, source, CAST(least(floor(CAST(round(p, 4) AS DECIMAL(9,4)) * 10), 9) AS INTEGER) AS bin,
       count(*) AS predictions, avg(p) AS mean_probability, avg(CASE WHEN hit THEN 1.0 ELSE 0.0 END) AS actual_rate
FROM cases GROUP BY 1, 2, 3"""

BOOKMAKER_COMPARISON_SQL = "WITH " + ODDS_LONG_CTE + ", " + BOOKMAKER_NAMES_CTE + """,
seasons AS (SELECT season, count(DISTINCT match_id) AS matches FROM match_rows GROUP BY season),
full_quotes AS (
  SELECT q.*, o.season, s.MAX_BETH, s.MAX_BETD, s.MAX_BETA
  FROM quotes q JOIN one_row o USING (match_id) JOIN summary s USING (match_id) WHERE h > 0 AND d > 0 AND a > 0
)
SELECT q.bookmaker, q.season, n.name, count(*) AS quotes, count(*) / any_value(s.matches) AS coverage,
       avg(1 / h + 1 / d + 1 / a - 1) AS mean_margin,
       sum(CAST(h = MAX_BETH AS INTEGER) + CAST(d = MAX_BETD AS INTEGER) + CAST(a = MAX_BETA AS INTEGER)) / (3 * count(*)) AS best_share
FROM full_quotes q JOIN seasons s USING (season) JOIN book_names n ON n.code = q.bookmaker
GROUP BY q.bookmaker, q.season, n.name"""

RESULTS_AUDIT_SQL = "WITH " + TYPED + r""",
raw AS (SELECT r.*, t.match_date AS day, t.home_goals AS hg, t.away_goals AS ag, """ + " + ".join(
    f"CAST(r.{c} IS NOT NULL AND t.{c} IS NULL AS INTEGER)" for c in COUNT_COLUMNS) + r""" AS bad_counts
  FROM match_rows r POSITIONAL JOIN typed t),
one AS (SELECT * FROM raw QUALIFY row_number() OVER (PARTITION BY match_id) = 1),
prices AS (UNPIVOT (SELECT match_id, COLUMNS('^odds_') FROM one) ON COLUMNS('^odds_') INTO NAME col VALUE v),
bad AS (SELECT match_id, count(*) AS n FROM prices
        WHERE NOT regexp_full_match(v, '([0-9]+\.?[0-9]*|\.[0-9]+)') GROUP BY match_id),
shared AS (SELECT div, match_date, home_team, away_team FROM one WHERE match_date IS NOT NULL
           GROUP BY ALL HAVING count(*) > 1),
row_counts AS (SELECT source_file, count(*) AS n FROM match_rows GROUP BY source_file)
SELECT o.source_file, any_value(c.n) AS row_count, any_value(c.n) - count(*) AS repeated_rows,
       count(*) FILTER (WHERE day IS NULL) AS undated,
       count(*) FILTER (WHERE full_time_result IS NULL OR full_time_result NOT IN ('H', 'D', 'A')) AS unresolved,
       count(*) FILTER (WHERE full_time_result IN ('H', 'D', 'A')
                        AND full_time_result != CASE WHEN hg > ag THEN 'H' WHEN hg < ag THEN 'A' WHEN hg = ag THEN 'D' END) AS contradictory,
       CAST(sum(bad_counts) AS BIGINT) AS bad_counts, CAST(sum(coalesce(b.n, 0)) AS BIGINT) AS bad_prices,
       count(s.div) AS shared_keys
FROM one o JOIN row_counts c USING (source_file) LEFT JOIN bad b USING (match_id)
LEFT JOIN shared s USING (div, match_date, home_team, away_team)
GROUP BY o.source_file"""


TEAM_NAMES_SQL = r"""
WITH sides AS (SELECT match_id, home_team AS team FROM match_rows UNION SELECT match_id, away_team FROM match_rows),
listed AS (SELECT home_team AS team FROM fixture_rows
           UNION ALL SELECT away_team FROM fixture_rows WHERE away_team IS DISTINCT FROM home_team),
spellings AS (SELECT team FROM sides UNION SELECT team FROM listed UNION SELECT team FROM team_places),
counted AS (
  SELECT team, (SELECT count(*) FROM sides s WHERE s.team = a.team) AS games,
         (SELECT count(*) FROM listed l WHERE l.team = a.team) AS fixtures, team IN (SELECT team FROM team_places) AS located,
         trim(regexp_replace(lower(nfc_normalize(team)), '\s+', ' ', 'g')) AS plain
  FROM spellings a WHERE team IS NOT NULL)
SELECT team, first_value(team) OVER (PARTITION BY plain ORDER BY games DESC, team) AS main_spelling, games, fixtures, located
FROM counted"""
