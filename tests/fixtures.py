"""Small invented inputs shared by the operator tests (all rows are made up for the tests)."""

from __future__ import annotations

# Listing JSON lines, made up for the tests: odd rows include a quoted rating,
# a null category list, a foreign postal code, absent keys and a broken line.
LISTINGS = [
    '{"business_id":"b1","name":"Post Stop","city":"Alton","state":"NY","postal_code":"10001","stars":1.0,'
    '"review_count":10,"categories":"Post Offices, Shipping"}',
    '{"business_id":"b2","name":"Box It","city":"Alton","state":"NY","postal_code":"10001","stars":2,'
    '"review_count":10,"categories":"Shipping","is_open":1}',
    '{"business_id":"b3","name":"Plain Co","city":"Birch","state":"NY","postal_code":"10001","stars":1.5,'
    '"review_count":25,"categories":null}',
    '{"business_id":"b4","name":"Salt, Smoke","city":"Cedar","state":"MA","postal_code":"02134","stars":4.0,'
    '"review_count":160,"categories":"Restaurants, Nightlife"}',
    '{"business_id":"b5","name":"Night Owl","city":"Cedar","state":"MA","postal_code":"02134","stars":5.0,'
    '"review_count":160,"categories":"Restaurants, Bars, Nightlife"}',
    '{"business_id":"b6","name":"Gate Inn","city":"Dover","state":"GA","postal_code":"30301","stars":"4.5",'
    '"review_count":11,"categories":"Hotels, Restaurants, Spas, Travel"}',
    '{"business_id":"b7","name":"Maple","city":"Elm","state":"AB","postal_code":"T5J 0N3","stars":3.0,'
    '"review_count":7,"categories":"Cafes"}',
    '{"business_id":"b8","stars":3.5,"review_count":5}',
    '{"business_id":"b9","postal_code":"10001","review_count":5}',
    "{not json",
]

# Census CSV lines, made up for the tests.
CENSUS = [
    '"Geography","Geographic Area Name","Total"',
    '"860Z200US10001","ZCTA5 10001","10"',
    '"860Z200US10001","ZCTA5 10001","8"',
    '"860Z200US02134","ZCTA5 02134","20"',
    '"860Z200US30301","ZCTA5 30301","0"',
    '"860Z200US60601","ZCTA5 60601","1,234"',
    '"short","row"',
]

# Point lines, made up for the tests: two valid, a short one, a bad number, junk.
POINT_LINES = [
    "10001-delimiter-Alton-delimiter-NY-delimiter-1.0-delimiter-10-delimiter-b1-delimiter-Post Stop"
    "-delimiter-Post Offices@Shipping-delimiter-10",
    "10001-delimiter-Birch-delimiter-NY-delimiter-1.5-delimiter-25-delimiter-b3-delimiter-Plain Co"
    "-delimiter--delimiter-10",
    "10001-delimiter-Alton-delimiter-NY-delimiter-3.0-delimiter-4-delimiter-x1",
    "10001-delimiter-Alton-delimiter-NY-delimiter-high-delimiter-4-delimiter-x2-delimiter-Bad-delimiter-Bars"
    "-delimiter-10",
    "junk",
]


def lines_frame(spark, values):
    """A ``(line_id, value)`` table numbering lines from 1."""
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "line_id long, value string")
