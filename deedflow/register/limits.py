"""Allowed values in the register, shared by validation checks, models and test data generation."""

from datetime import date

# Allowed house values. Ranges are inclusive.
AREA_RANGE = (60, 200)
ALLOWED_BEDROOMS = (1.0, 2.0, 3.0, 4.0)
ALLOWED_BATHROOMS = (1.0, 1.5, 2.0, 2.5)
MIN_YEAR = 2000
PLOT_SIZE_RANGE = (0, 60)
FLOOR_RANGE = (0, 10)
GROUND_FLOORS = (0, 1)
PARKING_LOTS_RANGE = (0, 5)
PRICE_PER_AREA_RANGE = (70, 180)

# Allowed person values. Ranges are inclusive.
LATITUDE_RANGE = (35.6, 35.8)
LONGITUDE_RANGE = (51.24, 51.5)
COORDINATE_DECIMALS = 8
BIRTHDAY_RANGE = (date(1950, 1, 1), date(2000, 12, 31))

# Maximum lengths of string columns, in code points.
PERSON_TEXT_LENGTHS = {"f_name": 50, "l_name": 50, "national_code": 10}
HOUSE_TEXT_LENGTHS = {"year": 4}
