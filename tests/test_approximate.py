"""Approximate jobs against exact answers, within the error each job promises."""

from eddyline.plans import bus, events, lines



def test_distinct_words_per_hour_within_five_percent(spark, sf001, con001):
    exact = dict(con001.execute("""
        WITH l AS (SELECT epoch_ms(landed_ts) AS ms, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS trimmed
                   FROM landed_lines WHERE feed = 'chatter'),
        t AS (SELECT ms, unnest(CASE WHEN trimmed = '' THEN []::VARCHAR[]
                                     ELSE regexp_split_to_array(trimmed, '[ \t\n\x0B\f\r]') END) AS w FROM l)
        SELECT ms - ms % 3600000, count(DISTINCT w) FROM t WHERE w <> '' GROUP BY 1
    """).fetchall())
    got = {r.hour_start: r.distinct_words for r in lines.approx_distinct_words_hourly(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_top_words_cover_heavy_words(spark, sf001):
    words = bus.decoded_words(spark, sf001).toPandas()
    words["day"] = words["broker_ts"].astype("int64") // 10**6 // 86_400_000 * 86_400_000
    got = bus.approx_top_words_daily(spark, sf001).toPandas()
    for day, g in words.groupby("day"):
        totals = g.groupby("word")["count"].sum()
        pos = g.loc[g["count"] > 0, "count"].sum()
        absolute = g["count"].abs().sum()
        mine = got[got["day_start"] == day].set_index("word")["est_total"]
        assert len(mine) <= 20
        for w, t in totals.items():
            if t >= 0.01 * pos:
                assert w in mine.index
        for w, est in mine.items():
            assert abs(est - totals[w]) <= 0.001 * absolute


def test_lateness_quantiles_within_rank_error(spark, sf001, con001):
    lags = [r[0] for r in con001.execute("""
        SELECT coalesce(greatest(max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - event_ms, 0), 0)
        FROM timed_events WHERE NOT marker AND event_ms IS NOT NULL
    """).fetchall()]
    lags.sort()
    n = len(lags)
    for r in events.lateness_quantiles(spark, sf001).collect():
        lo = sum(1 for x in lags if x < r.lag_ms)
        hi = sum(1 for x in lags if x <= r.lag_ms)
        target = r.q * n
        assert lo - 0.001 * n <= target <= hi + 0.001 * n
