"""Compare the clustering and similarity reports with brute-force results on the sample data."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    create_input_folder,
    to_sorted_rows,
)
from waymark.analytics.cities import travel_regions
from waymark.analytics.hotels import hotel_duplicate_clusters, similar_hotels
from waymark.analytics.places import dining_districts


def test_dining_districts(spark, sample, duck):
    points = to_sorted_rows(
        run_sql_definition(
            duck, "stg_restaurants", "restaurant_row_id, latitude, longitude"
        )
    )
    assignments = brute_force.dbscan(points, 200, 4)
    cluster_sizes = Counter(
        cluster for _, role, cluster in assignments if role != "noise"
    )
    assert_same_rows(
        dining_districts(spark, sample),
        [(*row, cluster_sizes.get(row[2])) for row in assignments],
    )


def test_hotel_duplicate_clusters(spark, sample, duck):
    hotels = to_sorted_rows(
        run_sql_definition(
            duck,
            "stg_hotels",
            "hotel_id, latitude, longitude, lower(hotel_name), recommended_rank",
        )
    )
    cluster_by_hotel = brute_force.cluster_by_name(
        [hotel for hotel in hotels if hotel[3]], 150, 2
    )
    clusters = defaultdict(dict)
    for hotel_id, *_, rank in hotels:
        clusters[cluster_by_hotel.get(hotel_id, hotel_id)][hotel_id] = rank
    expected = [
        (hotel_id, cluster, len(ranks), rank == min(ranks.values()))
        for cluster, ranks in clusters.items()
        for hotel_id, rank in ranks.items()
    ]
    assert_same_rows(hotel_duplicate_clusters(spark, sample), expected)


def test_travel_regions(spark, sample, duck):
    landmarks = defaultdict(set)
    rows = to_sorted_rows(
        run_sql_definition(
            duck,
            "stg_landmarks",
            "city, landmark_name, latitude, longitude",
            "city <> ''",
        )
    )
    for city, name, *position in rows:
        landmarks[city] |= (
            {(name, *position)}
            if name and brute_force.is_valid_position(*position)
            else set()
        )
    region_by_city = brute_force.components(
        {a: {b for b in landmarks if landmarks[a] & landmarks[b]} for a in landmarks}
    )
    members = {
        city: [
            other
            for other in landmarks
            if region_by_city[other] == region_by_city[city]
        ]
        for city in landmarks
    }
    expected = [
        (
            city,
            region_by_city[city],
            len(members[city]),
            len(city_landmarks),
            len(set().union(*map(landmarks.get, members[city]))),
        )
        for city, city_landmarks in landmarks.items()
    ]
    assert_same_rows(travel_regions(spark, sample), expected)


def test_similar_hotels(spark, sample, duck):
    cities = dict(
        to_sorted_rows(run_sql_definition(duck, "hotels_in_cities", "hotel_id, city"))
    )
    amenities = dict(
        to_sorted_rows(run_sql_definition(duck, "hotel_amenities", "hotel_id, items"))
    )
    top_scores = brute_force.top_similarities(
        [(hotel_id, cities[hotel_id], amenities[hotel_id]) for hotel_id in cities],
        5,
        0.5,
    )
    actual = to_sorted_rows(similar_hotels(spark, sample))
    for hotel_id, other_id, similarity in actual:
        assert hotel_id != other_id and cities[hotel_id] == cities[other_id]
        assert (
            similarity
            == brute_force.jaccard(amenities[hotel_id], amenities[other_id])
            >= 0.5
        )
    assert Counter(hotel_id for hotel_id, _, _ in set(actual)) == Counter(
        {hotel_id: len(scores) for hotel_id, scores in top_scores.items()}
    )
    assert sum(similarity for _, _, similarity in actual) >= 0.98 * sum(
        map(sum, top_scores.values())
    )


@pytest.mark.parametrize(("amenities", "each"), [(25, 9), (60, 10)])
def test_similar_hotels_approximates_exact_top_k_in_large_city(
    spark, tmp_path, amenities, each
):
    amenity_matrix = (
        np.random.default_rng(13).random((4000, amenities)).argsort(axis=1) < each
    ).astype(np.float32)
    amenity_lists = [",".join(map(str, np.flatnonzero(row))) for row in amenity_matrix]
    city_centre = {"latitude": 30.0, "longitude": 31.0}
    hotels = [
        {"id": n, "name": str(n), "amenities": amenity_list, **city_centre}
        for n, amenity_list in enumerate(amenity_lists)
    ]
    result_df = similar_hotels(
        spark,
        create_input_folder(
            tmp_path, bronze_hotels=hotels, city_locations=[("A", 30.0, 31.0)]
        ),
    )
    intersection_sizes = amenity_matrix @ amenity_matrix.T
    np.fill_diagonal(intersection_sizes, 0)
    top_scores = np.sort(intersection_sizes / (2 * each - intersection_sizes), axis=1)[
        :, -5:
    ]
    assert (
        sum(similarity for _, _, similarity in to_sorted_rows(result_df))
        >= 0.9 * top_scores[top_scores >= 0.5].sum()
        > 0
    )
