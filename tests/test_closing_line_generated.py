"""The closing line against a plain-Python brute force on generated quote deliveries.

Generated deliveries mix whole-number ids written as text ("12", "12.0"), ids
that are not numbers, NULL and NaN totals and spreads, NULL providers and
variant spellings of listed books, and repeated deliveries of a game.
"""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linecast.operators.quotes import PROVIDER_PREFERENCE, closing_line, explode_quotes

SCHEMA = ("game_id string, season int, received_at timestamp, arrival_seq long, "
          "lines array<struct<provider: string, spread: double, formatted_spread: string, "
          "spread_open: double, over_under: double, over_under_open: double, "
          "home_moneyline: long, away_moneyline: long>>")

PROVIDERS = [*PROVIDER_PREFERENCE, "draftkings", "Bovada ", "Other Book", None]
IDS = ["12", "12.0", "13", " 13 ", "14.5", "abc", "7"]
MAYBE_NUMBER = st.one_of(st.none(), st.just(float("nan")),
                         st.sampled_from([41.5, 44.0, 52.5, 60.0]))
QUOTE = st.tuples(st.sampled_from(PROVIDERS), MAYBE_NUMBER, MAYBE_NUMBER)
DELIVERY = st.tuples(st.sampled_from(IDS),
                     st.one_of(st.none(), st.lists(QUOTE, max_size=4)))


def _parse_id(text):
    t = text.strip()
    head, _, tail = t.partition(".")
    if head.lstrip("+-").isdigit() and set(tail) <= {"0"}:
        return int(head)
    return None


def _brute_force(deliveries):
    best = {}
    for seq, (gid, quotes) in enumerate(deliveries):
        game = _parse_id(gid)
        if game is None or not quotes:
            continue
        for pos, (provider, spread, total) in enumerate(quotes):
            if total is None or math.isnan(total):
                continue
            rank = (PROVIDER_PREFERENCE.index(provider) + 1
                    if provider in PROVIDER_PREFERENCE else len(PROVIDER_PREFERENCE) + 1)
            key = (rank, seq, pos)
            clean_spread = None if spread is None or math.isnan(spread) else spread
            if game not in best or key < best[game][0]:
                best[game] = (key, (game, total, clean_spread, provider))
    return sorted(v[1] for v in best.values())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(DELIVERY, min_size=1, max_size=8))
def test_closing_line_matches_brute_force(spark, deliveries):
    rows = [(gid, 2024, None, seq,
             None if quotes is None else
             [(p, s, None, None, t, None, None, None) for p, s, t in quotes])
            for seq, (gid, quotes) in enumerate(deliveries)]
    lines = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in closing_line(explode_quotes(lines)).collect())
    assert got == _brute_force(deliveries)
