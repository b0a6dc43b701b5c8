"""Reference results for each analysis, computed on small tables in plain Python without Spark or SQL."""

import copy
import datetime
import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import combinations
from statistics import fmean
from types import SimpleNamespace

import pyarrow.parquet as pq

from patronlens.operators.minhash import MULTIPLIERS
from tests import brute_force
from tests.brute_force import group_into_sets

ID_KINDS = ("user", "business")


def group_by_key(pairs: Iterable[tuple]) -> dict[object, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def rank_top_k(scores: dict, k: int | None = None) -> list[tuple]:
    """Return (rank, key, score) for the ``k`` highest scores, breaking ties by key."""
    top_entries = sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:k]
    return [(rank, *entry) for rank, entry in enumerate(top_entries, 1)]


def is_finite(stars: float | None) -> bool:
    return stars is not None and math.isfinite(stars)


def mean_stars(rows: list) -> float | None:
    stars = [row.stars for row in rows if is_finite(row.stars)]
    return fmean(stars) if stars else None


def get_non_null_pairs(rows: list) -> list[tuple[str, str]]:
    return [row.pair for row in rows if None not in row.pair]


def filter_valid_ratings(rows: list) -> list:
    return [row for row in rows if None not in row.pair and is_finite(row.stars)]


def vectors(stars: dict[tuple, float], axis: int) -> dict[str, dict[str, float]]:
    entries = group_by_key(
        (pair[axis], (pair[1 - axis], value)) for pair, value in stars.items()
    )
    return defaultdict(
        dict, {entity_id: dict(sorted(vector)) for entity_id, vector in entries.items()}
    )


def compute_correlation(
    left: dict, right: dict
) -> tuple[int, float | None, float | None, float | None]:
    """Return the count, both means and the Pearson correlation over the keys that two vectors share."""
    xs, ys = (
        [Fraction(f"{vector[key]:.9f}") for key in sorted(left.keys() & right.keys())]
        for vector in (left, right)
    )
    if not xs:
        return 0, None, None, None
    mean_x = sum(xs) / len(xs)
    mean_y = sum(ys) / len(ys)
    denominator_sq = sum((x - mean_x) ** 2 for x in xs) * sum(
        (y - mean_y) ** 2 for y in ys
    )
    numerator = sum((x - mean_x) * (y - mean_y) for x, y in zip(xs, ys, strict=True))
    return (
        len(xs),
        float(mean_x),
        float(mean_y),
        numerator / math.sqrt(denominator_sq) if denominator_sq else None,
    )


def format_itemsets(itemsets: Iterable[tuple]) -> list[tuple]:
    return [(",".join(sorted(items)), len(items), *rest) for items, *rest in itemsets]


class ReferenceResults:
    """Reference implementations, with one method per analysis using that analysis's default parameters."""

    def __init__(self, data_dir: str) -> None:
        def read_rows(name: str) -> list[SimpleNamespace]:
            rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
            return [
                SimpleNamespace(
                    **row, pair=(row.get("user_id"), row.get("business_id"))
                )
                for row in rows
            ]

        self.reviews = read_rows("reviews")
        self.businesses = read_rows("businesses")
        self.requests = read_rows("test_pairs")
        self.ratings = sorted(read_rows("ratings"), key=lambda row: row.row_id)
        self.visits = get_non_null_pairs(read_rows("visits"))
        self.coreviews = get_non_null_pairs(read_rows("coreviews"))
        self.watched = {
            row.set_id: set(row.business_ids or ()) - {None}
            for row in read_rows("watched_sets")
        }
        listings = [(row.business_id, row.state) for row in self.businesses]
        self.states = defaultdict(
            list, group_by_key(listing for listing in listings if None not in listing)
        )
        self.asked = set(get_non_null_pairs(self.requests))
        self.stars = group_by_key(
            (row.pair, row.stars) for row in filter_valid_ratings(self.ratings)
        )
        self.last = {pair: stars[-1] for pair, stars in self.stars.items()}
        self.last_by_user, self.last_by_business = (
            vectors(self.last, axis) for axis in (0, 1)
        )
        self.summed_by_business = vectors(
            {pair: sum(stars) for pair, stars in self.stars.items()}, 1
        )
        self.raters = [pair[::-1] for pair in get_non_null_pairs(self.ratings)]
        self.frequent = {
            frozenset(items): n
            for items, n in brute_force.count_frequent_itemsets(self.visits, 8)
        }
        self.links = self._links(4)
        self.networks = brute_force.components(brute_force.ends(self.links), self.links)

    # Reviews

    def audit_review_inputs(self):
        listing_counts = Counter(row.business_id for row in self.businesses)
        checks = {
            "null_user": lambda row: row.user_id is None,
            "null_business": lambda row: row.business_id is None,
            "null_useful": lambda row: row.useful is None,
            "null_text": lambda row: row.text is None,
            "unusable_stars": lambda row: not is_finite(row.stars),
            "unlisted_business": lambda row: row.business_id is not None
            and not listing_counts[row.business_id],
            "multiply_listed_business": lambda row: row.business_id is not None
            and listing_counts[row.business_id] > 1,
        }
        counts = [
            (name, sum(map(predicate, self.reviews)))
            for name, predicate in checks.items()
        ]
        return [
            *counts,
            ("repeated_delivery", len(self.reviews) - len(self.first_deliveries())),
        ]

    def first_deliveries(self):
        return list({row.review_id: row for row in self.reviews}.values())

    @staticmethod
    def _measures(rows):
        max_text_length = max(
            (len(row.text) for row in rows if row.text is not None), default=None
        )
        n_useful = sum((row.useful or 0) > 0 for row in rows)
        n_five_star = sum(row.stars == 5 for row in rows)
        return len(rows), n_useful, n_five_star, mean_stars(rows), max_text_length

    def review_profile(self):
        _, n_useful, n_five_star, _, max_text_length = self._measures(self.reviews)
        profile = [n_useful, n_five_star, max_text_length]
        for axis in (0, 1):
            counts = Counter(
                row.pair[axis] for row in self.reviews if row.pair[axis] is not None
            )
            profile += [
                len(counts),
                ",".join(
                    f"{entity_id}:{n}" for _, entity_id, n in rank_top_k(counts, 20)
                ),
            ]
        return [tuple(profile)]

    def review_stats_by_key(self):
        groups = group_by_key(
            (key, row)
            for row in self.reviews
            for key in zip(ID_KINDS, row.pair, strict=True)
        )
        return [
            (*key, *self._measures(rows))
            for key, rows in groups.items()
            if None not in key
        ]

    def state_ranking(self, reviews=None):
        rated_reviews = [row for row in reviews or self.reviews if is_finite(row.stars)]
        stars_by_state = group_by_key(
            (state, row.stars)
            for row in rated_reviews
            for state in self.states[row.business_id]
        )
        means = {state: fmean(stars) for state, stars in stars_by_state.items()}
        return [
            (state, mean, len(stars_by_state[state]), rank)
            for rank, state, mean in rank_top_k(means)
        ]

    def top_states(self):
        return [
            (rank, state, mean) for state, mean, _, rank in self.state_ranking()[:5]
        ]

    def top_businesses_per_state(self):
        reviews = group_by_key((row.business_id, row) for row in self.reviews)
        businesses_by_state = group_into_sets(
            (state, business) for business in reviews for state in self.states[business]
        )
        return [
            (state, rank, business, n, mean_stars(reviews[business]))
            for state, businesses in businesses_by_state.items()
            for rank, business, n in rank_top_k(
                {business: len(reviews[business]) for business in businesses}, 20
            )
        ]

    def export_state_interactions(self):
        pairs_by_state = group_by_key(
            (state, pair)
            for pair in get_non_null_pairs(self.reviews)
            for state in self.states[pair[1]]
            if state
        )
        return [
            (state, len(pairs), *[len(set(ids)) for ids in zip(*pairs, strict=True)])
            for state, pairs in pairs_by_state.items()
        ]

    def monthly_stars(self):
        rows = [
            row
            for row in self.first_deliveries()
            if row.business_id is not None and is_finite(row.stars)
        ]
        monthly_reviews = group_by_key(
            ((row.business_id, f"{row.posted_at:%Y-%m}"), row)
            for row in rows
            if row.posted_at
        )
        return [
            (*key, *self._measures(reviews)[:2], mean_stars(reviews))
            for key, reviews in monthly_reviews.items()
        ]

    # Interactions

    def merge_repeated_ratings(self):
        return [
            (*pair, len(stars), sum(stars), stars[-1])
            for pair, stars in self.stars.items()
        ]

    def latest_ratings(self):
        sorted_reviews = sorted(
            filter_valid_ratings(self.reviews),
            key=lambda row: (row.posted_at or datetime.datetime.min, row.review_id),
        )
        return list(
            {
                row.pair: (*row.pair, row.review_id, row.stars)
                for row in sorted_reviews
            }.values()
        )

    def upsert_ratings_from_reviews(self):
        merged = self.last | {
            (user, business): stars
            for user, business, _, stars in self.latest_ratings()
        }
        return [
            (
                *pair,
                stars,
                {None: "inserted", stars: "unchanged"}.get(
                    self.last.get(pair), "updated"
                ),
            )
            for pair, stars in merged.items()
        ]

    def extend_id_dictionaries(self):
        entries = []
        for axis, kind in enumerate(ID_KINDS):
            existing_ids = {pair[axis] for pair in get_non_null_pairs(self.ratings)}
            ids = sorted(existing_ids) + sorted(
                {pair[axis] for pair in self.asked} - existing_ids
            )
            entries += [
                (kind, entity_id, idx, entity_id not in existing_ids)
                for idx, entity_id in enumerate(ids)
            ]
        return entries

    def build_id_dictionaries(self):
        return [entry[:3] for entry in self.extend_id_dictionaries() if not entry[3]]

    def encode_and_decode_ratings(self):
        index = {
            (kind, entity_id): idx
            for kind, entity_id, idx in self.build_id_dictionaries()
        }
        return [
            (
                row.row_id,
                index["user", row.user_id],
                index["business", row.business_id],
                row.stars,
                *row.pair,
            )
            for row in filter_valid_ratings(self.ratings)
        ]

    def build_baskets(self):
        return [
            (
                kind,
                basket_id,
                ",".join(sorted(set(items))),
                len(set(items)),
                len(items),
                len(items) > 8,
            )
            for axis, kind in enumerate(ID_KINDS)
            for basket_id, items in group_by_key(
                (pair[axis], pair[1 - axis]) for pair in self.visits
            ).items()
        ]

    def rating_vectors(self):
        def format_vector(vector):
            rounded_stars = (
                Decimal(str(stars)).quantize(Decimal("0.1"), ROUND_HALF_UP)
                for stars in vector.values()
            )
            return ",".join(
                f"{key}:{stars}"
                for key, stars in zip(vector, rounded_stars, strict=True)
            )

        return [
            (
                kind,
                entity_id,
                format_vector(vector),
                len(vector),
                fmean(vector.values()),
            )
            for axis, kind in enumerate(ID_KINDS)
            for entity_id, vector in vectors(self.last, axis).items()
        ]

    def user_cooccurrence(self):
        counts = vectors(Counter(self.coreviews), 0)
        return [
            (
                a,
                b,
                len(shared),
                sum(counts[a][business] * counts[b][business] for business in shared),
            )
            for a, b in combinations(sorted(counts), 2)
            if len(shared := counts[a].keys() & counts[b].keys()) >= 2
        ]

    def corated_stars(self):
        return [
            (
                set_id,
                user,
                *sorted(ids),
                *[user_ratings[business] for business in sorted(ids)],
            )
            for set_id, ids in self.watched.items()
            for user, user_ratings in self.last_by_user.items()
            if len(ids) == 2 and ids <= user_ratings.keys()
        ]

    # Itemsets

    def _support(self, items):
        return sum(
            basket.issuperset(items) for basket in group_into_sets(self.visits).values()
        )

    def frequent_itemsets(self):
        return format_itemsets(self.frequent.items())

    def frequent_set_census(self):
        counts = Counter(
            (len(items), n)
            for items, n in brute_force.count_frequent_itemsets(self.visits, 5)
        )
        return [
            (*size_and_support, n_sets) for size_and_support, n_sets in counts.items()
        ]

    def leading_set_support(self):
        visitors = group_into_sets(pair[::-1] for pair in self.visits)
        rows = []
        for state, businesses in group_into_sets(
            (state, id_) for id_ in visitors for state in self.states[id_]
        ).items():
            top_businesses = [
                id_
                for _, id_, _ in rank_top_k(
                    {id_: len(visitors[id_]) for id_ in businesses}, 5
                )
            ]
            itemsets = [
                (ids, self._support(set(ids)))
                for size in range(2, 6)
                for ids in combinations(top_businesses, size)
            ]
            rows += [(state, *row) for row in format_itemsets(itemsets) if row[2]]
        return rows

    def all_watched_supports(self):
        return [
            (set_id, len(ids), self._support(ids))
            for set_id, ids in self.watched.items()
            if ids
        ]

    def watched_set_support(self):
        return [row for row in self.all_watched_supports() if row[2]]

    def extend_frequent_pairs(self):
        pairs = sorted(sorted(items) for items in self.frequent if len(items) == 2)
        return [
            (*left, right[1])
            for left, right in combinations(pairs, 2)
            if left[0] == right[0]
        ]

    def chunk_candidate_sets(self):
        candidates = set()
        for rows in group_by_key(
            (ord(pair[0][:1] or "\0") % 2, pair) for pair in self.visits
        ).values():
            local_min_support = Fraction(
                8 * len(group_into_sets(rows)), len(group_into_sets(self.visits))
            )
            local_itemsets = brute_force.count_frequent_itemsets(
                rows, max(math.floor(local_min_support), 1)
            )
            candidates |= {
                tuple(items)
                for items, n in local_itemsets
                if len(items) == 1 or n >= local_min_support
            }
        return format_itemsets(
            (items, n := self._support(items), n >= 8) for items in candidates
        )

    def closed_business_sets(self):
        superset_supports = {
            items: [n for other, n in self.frequent.items() if other > items]
            for items in self.frequent
        }
        return format_itemsets(
            (items, n, not superset_supports[items])
            for items, n in self.frequent.items()
            if n not in superset_supports[items]
        )

    def association_rules(self):
        n_baskets = len(group_into_sets(self.visits))
        return [
            (
                ",".join(sorted(items - {item})),
                item,
                n,
                confidence,
                confidence * n_baskets / self._support([item]),
            )
            for items, n in self.frequent.items()
            for item in items
            if len(items) > 1
            and (confidence := n / self.frequent[items - {item}]) >= 0.5
        ]

    def basket_suggestions(self):
        suggestions = []
        for user, basket in group_into_sets(self.visits).items():
            confidences_by_item = group_by_key(
                (*(items - basket), n / self.frequent[items & basket])
                for items, n in self.frequent.items()
                if len(items) == 2 and len(items & basket) == 1
            )
            scores = {
                item: max(confidences)
                for item, confidences in confidences_by_item.items()
                if max(confidences) >= 0.5
            }
            suggestions += [(user, *entry) for entry in rank_top_k(scores, 3)]
        return suggestions

    def state_frequent_sets(self):
        pairs_by_state = group_by_key(
            (state, pair)
            for pair in get_non_null_pairs(self.reviews)
            for state in self.states[pair[1]]
        )
        return [
            (state, *row)
            for state, pairs in pairs_by_state.items()
            for row in format_itemsets(brute_force.count_frequent_itemsets(pairs, 6))
        ]

    # Similarity

    def _matrix(self):
        users = sorted({user for _, user in self.raters})
        return {
            business: sorted(map(users.index, raters))
            for business, raters in group_into_sets(self.raters).items()
        }, len(users)

    def _signatures(self):
        matrix, n_users = self._matrix()
        return {
            business: [
                min((a * x + 1) % n_users for x in user_indices) for a in MULTIPLIERS
            ]
            for business, user_indices in matrix.items()
        }

    def _buckets(self):
        signatures = sorted(self._signatures().items())
        return group_by_key(
            ((band, *signature[2 * band :][:2]), business)
            for business, signature in signatures
            for band in range(59)
        )

    def characteristic_matrix(self):
        return [
            (business, ",".join(map(str, user_indices)), len(user_indices))
            for business, user_indices in self._matrix()[0].items()
        ]

    def minhash_signatures(self):
        return [
            (business, ",".join(map(str, signature)))
            for business, signature in self._signatures().items()
        ]

    def lsh_shared_buckets(self):
        return [
            (*bucket, len(ids), ",".join(ids))
            for bucket, ids in self._buckets().items()
            if len(ids) > 1
        ]

    def lsh_candidate_pairs(self):
        n_bands = Counter(
            pair for ids in self._buckets().values() for pair in combinations(ids, 2)
        )
        return [
            (a, b, n_bands[a, b], similarity)
            for a, b, _, similarity in brute_force.compute_jaccard_pairs(self.raters)
            if n_bands[a, b]
        ]

    def lsh_similar_businesses(self):
        return [
            (a, b, similarity)
            for a, b, _, similarity in self.lsh_candidate_pairs()
            if similarity >= 0.5
        ]

    def lsh_recall_report(self):
        candidates = {row[:2] for row in self.lsh_candidate_pairs()}
        hits_by_bin = group_by_key(
            (int(10 * row[3] + 1e-9), row[:2] in candidates)
            for row in self.exact_similar_businesses()
        )
        return [
            (similarity_bin, len(hits), sum(hits), fmean(hits))
            for similarity_bin, hits in hits_by_bin.items()
        ]

    def exact_similar_businesses(self, extra_raters=()):
        return [
            pair
            for pair in brute_force.compute_jaccard_pairs([*self.raters, *extra_raters])
            if pair[3] >= 0.5
        ]

    def similar_users(self):
        return [
            (a, b, similarity)
            for a, b, _, similarity in brute_force.compute_jaccard_pairs(
                get_non_null_pairs(self.ratings)
            )
            if similarity >= 0.5
        ]

    @staticmethod
    def _similarities(raters):
        pairs = brute_force.compute_jaccard_pairs(raters)
        return vectors(
            {
                pair: similarity
                for a, b, n, similarity in pairs
                if n
                for pair in ((a, b), (b, a))
            },
            0,
        )

    def nearest_businesses(self):
        similarities = self._similarities(self.raters)
        return [
            (business, *entry)
            for business, neighbours in similarities.items()
            for entry in rank_top_k(neighbours, 5)
        ]

    @staticmethod
    def _with_sizes(labels):
        return [
            (vertex, label, list(labels.values()).count(label))
            for vertex, label in labels.items()
        ]

    def similar_business_groups(self):
        edges = [pair[:2] for pair in self.exact_similar_businesses()]
        return self._with_sizes(brute_force.components(brute_force.ends(edges), edges))

    def refresh_similar_businesses(self):
        batches = [], [pair[::-1] for pair in self.asked]
        old, new = (
            {
                (a, b): similarity
                for a, b, _, similarity in self.exact_similar_businesses(batch)
            }
            for batch in batches
        )
        outcomes = dict.fromkeys(new, "added") | dict.fromkeys(old, "removed")
        outcomes |= {
            pair: "unchanged" if old[pair] == new[pair] else "changed"
            for pair in old.keys() & new.keys()
        }
        return [
            (*pair, old.get(pair), new.get(pair), outcome)
            for pair, outcome in outcomes.items()
        ]

    # Predictions

    def _all_stars(self, pair, axis):
        return [
            stars
            for rated_pair, ratings in self.stars.items()
            if rated_pair[axis] == pair[axis]
            for stars in ratings
        ]

    def classify_test_pairs(self):
        rating_counts = {
            pair: [len(self._all_stars(pair, axis)) for axis in (0, 1)]
            for pair in self.asked
        }
        categories = [["both_new", "new_user"], ["new_business", "known"]]
        request_counts = Counter(get_non_null_pairs(self.requests))
        return [
            (*pair, request_counts[pair], a, b, categories[a > 0][b > 0])
            for pair, (a, b) in rating_counts.items()
        ]

    @staticmethod
    def _weights(vectors_by_id):
        pairs = (
            (a, b, *compute_correlation(vectors_by_id[a], vectors_by_id[b]))
            for a, b in combinations(sorted(vectors_by_id), 2)
        )
        return [pair for pair in pairs if pair[2] >= 2]

    def user_pearson_weights(self):
        return self._weights(self.last_by_user)

    def item_pearson_weights(self):
        return [
            (a, b, n, weight or None)
            for a, b, n, _, _, weight in self._weights(self.summed_by_business)
        ]

    def item_neighbours(self):
        item_vectors = self.summed_by_business
        return [
            (
                user,
                business,
                neighbour,
                len(stars),
                sum(stars),
                compute_correlation(item_vectors[business], item_vectors[neighbour])[3]
                or 2.5,
            )
            for user, business in self.asked
            for (rater, neighbour), stars in self.stars.items()
            if rater == user and neighbour != business and item_vectors[business]
        ]

    def fallback_predictions(self):
        def predict_fallback(pair):
            stars_by_source = {
                "business": self._all_stars(pair, 1),
                "user": self._all_stars(pair, 0),
                "default": [2.5],
            }
            return next(
                (fmean(stars), source)
                for source, stars in stars_by_source.items()
                if stars
            )

        return [(*pair, *predict_fallback(pair)) for pair in self.asked]

    def predict_user_mean(self):
        return [
            (user, business, fmean(self.last_by_user[user].values() or [2.7]))
            for user, business in self.asked
        ]

    def predict_user_cf(self):
        predictions = []
        for user, business, mean in self.predict_user_mean():
            weighted_sum = total_weight = 0
            for rater, stars in self.last_by_business[business].items():
                _, _, rater_mean, weight = compute_correlation(
                    self.last_by_user[user], self.last_by_user[rater]
                )
                if weight:
                    weighted_sum = weighted_sum + weight * (stars - rater_mean)
                    total_weight = total_weight + abs(weight)
            predictions.append(
                (
                    user,
                    business,
                    (
                        min(max(mean + weighted_sum / total_weight, 0.0), 5.0)
                        if abs(weighted_sum) > 1e-9
                        else mean
                    ),
                )
            )
        return predictions

    def state_cf_predictions(self):
        def get_user_state_pairs(user, business):
            return [(user, state) for state in set(self.states[business]) - {""}]

        state_ratings = group_by_key(
            (key, stars)
            for pair, stars in self.last.items()
            for key in get_user_state_pairs(*pair)
        )
        rounded_means = {
            key: float(Decimal(fmean(stars)).quantize(1, ROUND_HALF_UP))
            for key, stars in state_ratings.items()
        }
        state_reference = copy.copy(self)
        state_reference.asked = {
            key for pair in self.asked for key in get_user_state_pairs(*pair)
        }
        state_reference.last_by_user, state_reference.last_by_business = (
            vectors(rounded_means, axis) for axis in (0, 1)
        )
        return state_reference.predict_user_cf()

    def predict_item_cf(self):
        terms_by_pair = group_by_key(
            (row[:2], row[3:]) for row in self.item_neighbours()
        )
        predictions = []
        for user, business, fallback, _ in self.fallback_predictions():
            terms = terms_by_pair.get((user, business), [])
            weighted_sum = abs(sum(n * stars * w for n, stars, w in terms))
            total_weight = sum(n * abs(w) for n, _, w in terms)
            predictions.append(
                (
                    user,
                    business,
                    weighted_sum / total_weight if weighted_sum > 1e-9 else fallback,
                )
            )
        return predictions

    def _weighted_mean(self, user, business, weights):
        user_ratings = self.last_by_user[user]
        if weights:
            return (
                user,
                business,
                len(weights),
                fmean(
                    [user_ratings[neighbour] for neighbour in weights],
                    list(weights.values()),
                ),
            )
        return (
            user,
            business,
            0,
            fmean(
                self.last_by_business[business].values()
                or user_ratings.values()
                or [2.5]
            ),
        )

    def top_neighbour_predictions(self):
        def get_top_neighbours(user, business):
            item_vectors = self.last_by_business
            candidates = self.last_by_user[user].keys() - {business}
            weights = {
                neighbour: round(
                    compute_correlation(
                        item_vectors[business], item_vectors[neighbour]
                    )[3]
                    or 0,
                    9,
                )
                for neighbour in candidates
            }
            return {
                neighbour: weight
                for _, neighbour, weight in rank_top_k(weights, 10)
                if weight > 0
            }

        return [
            self._weighted_mean(*pair, get_top_neighbours(*pair)) for pair in self.asked
        ]

    def similar_business_predictions(self):
        similarities = self._similarities(pair[::-1] for pair in self.last)

        def get_similar_businesses(user, business):
            weights = similarities[business]
            return {
                neighbour: weights[neighbour]
                for neighbour in self.last_by_user[user]
                if weights.get(neighbour, 0) >= 0.5
            }

        return [
            self._weighted_mean(*pair, get_similar_businesses(*pair))
            for pair in self.asked
        ]

    def prediction_error_report(self):
        predictors = {
            "user_mean": self.predict_user_mean,
            "user_cf": self.predict_user_cf,
        }
        predictors |= {
            "item_cf": self.predict_item_cf,
            "fallback": self.fallback_predictions,
        }
        report = []
        for name, predict in predictors.items():
            predictions = {row[:2]: row[2] for row in predict()}
            errors = [
                abs(predictions[row.pair] - row.stars)
                for row in filter_valid_ratings(self.requests)
            ]
            n_within_one_star = sum(round(error, 6) <= 1 for error in errors)
            report.append(
                (
                    name,
                    len(errors),
                    math.sqrt(fmean(error**2 for error in errors)),
                    fmean(errors),
                    n_within_one_star,
                )
            )
        return report

    def train_test_split_job(self):
        sorted_reviews = sorted(
            filter_valid_ratings(self.reviews),
            key=lambda row: (row.posted_at or datetime.datetime.min, row.review_id),
        )
        latest = {row.pair: row for row in sorted_reviews}
        reviews_by_user = group_by_key(
            (row.user_id, row) for row in sorted_reviews if latest[row.pair] is row
        )
        test_pairs = {
            row.pair
            for reviews in reviews_by_user.values()
            for row in reviews[len(reviews) - len(reviews) // 5 :]
        }
        train_businesses = {business for _, business in latest.keys() - test_pairs}
        return [
            (
                *pair,
                row.review_id,
                row.stars,
                "test" if pair in test_pairs else "train",
                pair[1] not in train_businesses,
            )
            for pair, row in latest.items()
        ]

    def recommendation_backtest_job(self, cutoff=datetime.datetime(2023, 7, 1)):
        dated_reviews = [row for row in self.reviews if row.posted_at]
        history = set(
            get_non_null_pairs([row for row in dated_reviews if row.posted_at < cutoff])
        )
        targets = {
            user: businesses
            for user, businesses in group_into_sets(
                set(get_non_null_pairs(dated_reviews)) - history
            ).items()
            if user in dict(history)
        }
        if not targets:
            return [(name, 0, 0, 0, None, None) for name in ("popular", "similar")]
        report = []
        for name, rows in group_by_key(
            (row[0], row[1:])
            for row in brute_force.compute_recommendations(history, 10)
        ).items():
            hits = group_by_key(
                (user, rank)
                for user, rank, business in rows
                if business in targets.get(user, ())
            )
            recall = fmean(
                len(hits.get(user, ())) / len(businesses)
                for user, businesses in targets.items()
            )
            mrr = sum(1 / min(ranks) for ranks in hits.values()) / len(targets)
            n_recommendations = sum(user in targets for user, *_ in rows)
            report.append(
                (
                    name,
                    len(targets),
                    n_recommendations,
                    sum(map(len, hits.values())),
                    recall,
                    mrr,
                )
            )
        return report

    # User graph

    def weighted_links(self, threshold):
        return [(a, b, n) for a, b, n, _ in self.user_cooccurrence() if n >= threshold]

    def _links(self, threshold):
        return [edge[:2] for edge in self.weighted_links(threshold)]

    def graph_adjacency(self):
        adjacency = group_into_sets(
            arc for edge in self.links for arc in (edge, edge[::-1])
        )
        return [
            (user, ",".join(sorted(neighbours)), len(neighbours))
            for user, neighbours in adjacency.items()
        ]

    def _twins(self):
        """Map each user to their equivalence class. These small tables have no hot businesses, so there are no hot-key groups."""
        users_by_business = group_into_sets(pair[::-1] for pair in self.coreviews)
        shared_counts = (
            (user, (business, min(n, 4)))
            for (user, business), n in Counter(self.coreviews).items()
            if len(users_by_business[business]) > 1
        )
        signatures = group_into_sets(shared_counts)
        return {
            user: tuple(
                sorted(other for other in signatures if signatures[other] == signature)
            )
            for user, signature in signatures.items()
        }

    def links_counting_repeats(self):
        user_classes = self._twins()
        edges = brute_force.build_edges_by_row_count(self.coreviews, 4)
        counts = Counter(tuple(sorted(map(user_classes.get, edge))) for edge in edges)
        return [
            ("twins", a[0], b[0], len(a), len(b), n) for (a, b), n in counts.items()
        ]

    def link_class_members(self):
        user_classes = self._twins()
        return [
            (user, "twins", user_classes[user][0])
            for user, *_ in self.networks_counting_repeats()
        ]

    def networks_counting_repeats(self):
        edges = brute_force.build_edges_by_row_count(self.coreviews, 4)
        endpoints = brute_force.ends(edges)
        return [
            (user, endpoints.count(user), *rest)
            for user, *rest in self._with_sizes(
                brute_force.components(endpoints, edges)
            )
        ]

    def communities_counting_repeats(self):
        edges = brute_force.build_edges_by_row_count(self.coreviews, 4)
        labels = brute_force.propagate_labels(edges, 10)
        n_edges = len(edges)
        internal_edge_counts = Counter(
            labels[a] for a, b in edges if labels[a] == labels[b]
        )
        degree_sums = Counter(map(labels.get, brute_force.ends(edges)))
        modularity = {
            label: internal_edge_counts[label] / n_edges
            - (degree_sums[label] / (2 * n_edges)) ** 2
            for label in degree_sums
        }
        return [
            (user, label, size, internal_edge_counts[label], modularity[label])
            for user, label, size in self._with_sizes(labels)
        ]

    def paths_counting_repeats(self):
        edges = brute_force.build_edges_by_row_count(self.coreviews, 4)
        degrees = Counter(brute_force.ends(edges))
        components = group_by_key(
            (component, (-degrees[user], user))
            for user, component in brute_force.components(degrees, edges).items()
        )
        sources = {min(users)[1] for users in components.values()}
        return [row for row in brute_force.path_counts(edges) if row[0] in sources]

    def centrality_counting_repeats(self):
        return brute_force.compute_sampled_centrality(
            brute_force.build_edges_by_row_count(self.coreviews, 4), 32
        )

    def connected_components(self):
        return self._with_sizes(self.networks)

    def graph_threshold_sweep(self):
        sweep = []
        for threshold in range(2, 9):
            edges = self._links(threshold)
            sizes = Counter(
                brute_force.components(brute_force.ends(edges), edges).values()
            )
            sweep.append(
                (
                    threshold,
                    len(edges),
                    sizes.total(),
                    len(sizes),
                    max(sizes.values(), default=0),
                )
            )
        return sweep

    def network_favourite_businesses(self):
        return [
            (component, rank, business, n, n / len(users))
            for component, users in group_into_sets(
                entry[::-1] for entry in self.networks.items()
            ).items()
            for rank, business, n in rank_top_k(
                Counter(
                    business_id
                    for user, business_id in set(self.coreviews)
                    if user in users
                ),
                3,
            )
        ]

    def _paths(self):
        return [
            paths
            for paths in brute_force.all_shortest_paths(self.links)
            if len(paths[0]) > 1
        ]

    def shortest_path_counts(self):
        return [
            (paths[0][0], paths[0][-1], len(paths[0]) - 1, len(paths))
            for paths in self._paths()
        ]

    def acquaintance_path_counts(self):
        coreviewer_pairs = set(self._links(2))
        return [
            row for row in self.shortest_path_counts() if row[:2] in coreviewer_pairs
        ]

    def cut_user_impact(self):
        return brute_force.find_cut_vertices(self.links)

    def betweenness_after_top_cuts(self):
        scores_before = brute_force.betweenness(self.links)
        edges_by_component = group_by_key(
            (self.networks[edge[0]], (-score, edge))
            for edge, score in scores_before.items()
        )
        scores_after = brute_force.betweenness(
            set(self.links)
            - {min(scored_edges)[1] for scored_edges in edges_by_component.values()}
        )
        return [
            (*edge, float(scores_before[edge]), float(score))
            for edge, score in scores_after.items()
        ]

    def link_betweenness(self):
        return [
            (*edge, float(score))
            for edge, score in brute_force.betweenness(self.links).items()
        ]

    def user_centrality(self):
        distances_by_user = group_by_key(
            (source, distance) for source, _, distance, _ in self.shortest_path_counts()
        )
        betweenness_terms = group_by_key(
            (user, 0.5 / len(paths))
            for paths in self._paths()
            for path in paths
            for user in path[1:-1]
        )
        return [
            (
                user,
                distances.count(1),
                len(distances),
                len(distances) / sum(distances),
                math.fsum(betweenness_terms.get(user, ())),
            )
            for user, distances in distances_by_user.items()
        ]

    def home_state_modularity(self):
        def get_home_state(user):
            states = (
                state
                for business in group_into_sets(self.coreviews)[user]
                for state in set(self.states[business])
            )
            return rank_top_k(Counter(filter(None, states)) or {"unknown": 1})[0][1]

        scores, n_edges = [], len(self.links)
        for state, users in group_into_sets(
            (get_home_state(user), user) for user in self.networks
        ).items():
            endpoint_counts = [len(users.intersection(edge)) for edge in self.links]
            n_internal_edges = endpoint_counts.count(2)
            degree_sum = sum(endpoint_counts)
            scores.append(
                (
                    state,
                    len(users),
                    n_internal_edges,
                    degree_sum,
                    n_internal_edges / n_edges - (degree_sum / (2 * n_edges)) ** 2,
                )
            )
        return scores

    def label_propagation_communities(self):
        return self._with_sizes(brute_force.propagate_labels(self.links, 10))
