"""Rankings on small logs: segment filters, counting, ties and limits."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

from staylens.operators import segments as seg
from staylens.schema import HOTEL_KEY


def rows(df):
    return [tuple(r) for r in df.collect()]


# Rows are (is_booking, adults, children, user country, hotel continent, hotel country, market).


def test_one_or_three_adults_are_no_couple(make_log):
    log = make_log([(0, 1, 0, 9, 4, 9, 31), (1, 3, 0, 9, 4, 9, 31)])
    assert rows(seg.couples_top_hotels(log)) == []


def test_couples_with_children_and_bookings_count_alike(make_log):
    log = make_log([(0, 2, 0, 8, 4, 9, 31), (1, 2, 4, 9, 4, 9, 31), (0, 2, 1, 9, 6, 17, 5)])
    assert rows(seg.couples_top_hotels(log)) == [(4, 9, 31, 2), (6, 17, 5, 1)]


def test_domestic_search_without_booking_does_not_count(make_log):
    assert rows(seg.domestic_top_country(make_log([(0, 2, 0, 17, 6, 17, 5)]))) == []


def test_booking_from_abroad_does_not_count(make_log):
    assert rows(seg.domestic_top_country(make_log([(1, 2, 0, 9, 6, 17, 5)]))) == []


def test_domestic_bookings_add_up_over_a_country(make_log):
    home = [(1, 1, 0, 17, 6, 17, 5), (1, 4, 2, 17, 6, 17, 88)]
    log = make_log([*home, (1, 2, 0, 9, 4, 9, 31), (1, 2, 0, 8, 4, 9, 31), (1, 2, 0, 8, 4, 9, 31)])
    assert rows(seg.domestic_top_country(log)) == [(17, 2)]


def test_booked_families_do_not_count(make_log):
    assert rows(seg.families_unbooked_top_hotels(make_log([(1, 2, 3, 9, 4, 9, 31)]))) == []


def test_a_search_counts_once_however_many_children(make_log):
    log = make_log([(0, 2, 5, 9, 4, 9, 31), (0, 1, 1, 9, 6, 17, 5), (0, 1, 1, 9, 6, 17, 5)])
    assert rows(seg.families_unbooked_top_hotels(log)) == [(6, 17, 5, 2), (4, 9, 31, 1)]


def test_equal_counts_go_by_continent_country_then_market(make_log):
    hotels = [(4, 20, 1), (4, 9, 70), (4, 9, 31), (3, 99, 99)]
    log = make_log([(0, 2, 1, 9, *hotel) for hotel in hotels])
    assert rows(seg.families_unbooked_top_hotels(log)) == [(3, 99, 99, 1), (4, 9, 31, 1), (4, 9, 70, 1)]


def grid(continents, countries, markets):
    return list(product(continents, countries, markets))


def random_log(size, seed):
    """Searches by parties of all kinds for twenty hotels in four countries, some of them domestic."""
    draw = random.Random(seed)
    hotels = grid((3, 5), (30, 31), range(5))
    return [(draw.choice((0, 0, 0, 1, 2)), draw.randint(1, 3), draw.randint(0, 2), draw.choice((30, 31, 40)), *draw.choice(hotels)) for _ in range(size)]


def test_every_flag_but_one_means_unbooked(make_log):
    """Each flag has a market of its own name; only that of flag 1 is missing from the ranking."""
    log = make_log([(flag, 1, 1, 7, 5, 12, 100 + flag) for flag in range(-3, 5)])
    found = seg.families_unbooked_top_hotels(log, k=20).collect()
    assert sorted(r["hotel_market"] - 100 for r in found) == [-3, -2, -1, 0, 2, 3, 4]


def test_parties_without_children_add_nothing_to_a_family_hotel(make_log):
    adults_only = [(0, adults, 0, 7, 5, 12, 204) for adults in range(1, 10)]
    assert rows(seg.families_unbooked_top_hotels(make_log([*adults_only, (0, 1, 6, 7, 5, 12, 204)]))) == [(5, 12, 204, 1)]


def test_hotels_are_apart_if_any_part_of_the_key_differs(make_log):
    hotels = grid((1, 2), (1, 2), (1, 2))
    counted = seg.couples_hotel_counts(make_log([(0, 2, 0, 7, *hotel) for hotel in hotels for _ in range(sum(hotel))]))
    assert {tuple(r)[:3]: r["popularity"] for r in counted.collect()} == {hotel: sum(hotel) for hotel in hotels}


def test_among_many_equal_hotels_the_first_keys_stay(make_log):
    hotels = grid(range(6, 3, -1), (90, 14), (8, 301, 77))
    log = make_log([(1, 2, 1, 7, *hotel) for hotel in hotels], partitions=6)
    assert [r[:3] for r in rows(seg.couples_top_hotels(log))] == [(4, 14, 8), (4, 14, 77), (4, 14, 301)]


def test_the_hotel_searched_again_and_again_wins(make_log):
    """Market ``n`` is searched ``n`` times by the same couple."""
    log = make_log([(0, 2, 0, 7, 5, 12, n) for n in range(1, 8) for _ in range(n)])
    assert rows(seg.couples_top_hotels(log)) == [(5, 12, n, n) for n in (7, 6, 5)]


def test_order_and_partitions_of_the_log_have_no_effect(make_log):
    data = random_log(150, seed=21)
    found = [rows(seg.families_unbooked_top_hotels(make_log(part, partitions=n), k=8)) for part, n in ((data, 1), (sorted(data), 3), (data[::-1], 11))]
    assert found[0] and found[0] == found[1] == found[2]


def test_booked_and_unbooked_split_the_log(make_log):
    data = random_log(90, seed=22)
    booked = Counter(row[4:] for row in data if row[0] == 1)
    total = Counter(row[4:] for row in data)
    found = {tuple(r)[:3]: r for r in seg.booked_unbooked_by_hotel(make_log(data)).collect()}
    assert set(found) == set(total)
    assert all((r["booked"], r["unbooked"], r["total"]) == (booked[h], total[h] - booked[h], total[h]) for h, r in found.items())


def test_all_hotels_get_a_place_without_gaps(make_log):
    data = random_log(80, seed=23)
    expected = sorted(Counter(row[4:] for row in data).items(), key=lambda item: (-item[1], item[0]))
    ranked = seg.hotel_popularity_ranking(make_log(data, partitions=4)).orderBy("rank").collect()
    assert [(tuple(r)[:3], r["popularity"]) for r in ranked] == expected
    assert [r["rank"] for r in ranked] == list(range(1, len(expected) + 1))


def test_each_country_has_its_own_top_three(make_log):
    log = make_log([(0, 2, 0, 7, 5, country, market) for country, last in ((12, 5), (13, 2)) for market in range(1, last + 1) for _ in range(market)])
    found = seg.couples_top_hotels_per_country(log).collect()
    assert {(r["hotel_country"], r["place"]): (r["hotel_market"], r["popularity"]) for r in found} == {
        (12, 1): (5, 5), (12, 2): (4, 4), (12, 3): (3, 3), (13, 1): (2, 2), (13, 2): (1, 1),
    }


def test_one_pass_gives_the_three_separate_rankings(make_log):
    log = make_log(random_log(300, seed=24))
    combined = seg.segment_top_hotels_one_pass(log).collect()

    def part(segment):
        return [tuple(r)[2:] for r in sorted(combined, key=lambda r: r["place"]) if r["segment"] == segment]

    assert part("couples") == rows(seg.couples_top_hotels(log))
    assert part("families_unbooked") == rows(seg.families_unbooked_top_hotels(log))
    assert [(r[1], r[3]) for r in part("domestic")] == rows(seg.domestic_top_country(log))


def test_the_nested_ranking_holds_the_flat_one(make_log):
    log = make_log(random_log(60, seed=25))
    nested = seg.hotel_key_nested_ranking(log).collect()
    assert [(*r["hotel_id"], r["popularity"]) for r in nested] == rows(seg.couples_top_hotels(log))
    assert list(nested[0]["hotel_id"].asDict()) == HOTEL_KEY
