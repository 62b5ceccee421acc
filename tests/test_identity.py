"""Test identity resolution against a reference union-find over the same match keys."""

import re
from collections import Counter
from datetime import date

from deedflow.quality.identity import resolve_identities, person_identity_groups
from deedflow.schemas import HOUSES_SCHEMA, PERSONS_SCHEMA
from tests.rows import create_df, house, person, read_rows, values


def get_match_keys(row):
    code = row["national_code"] or ""
    birthplace = row["place_of_birth"] or ""
    birthday = row["birthday"]
    names = [(row[column] or "").strip(" ").lower() for column in ("f_name", "l_name")]
    if re.fullmatch("[0-9]+", code):
        yield int(code)
    if birthday and re.search("[0-9]", birthplace):
        yield birthday, birthplace
    if birthday and all(names):
        yield birthday, *names


def test_identity_groups_match_union_find(spark, any_folder):
    persons = read_rows(any_folder, "persons")
    parent = {row["id"]: row["id"] for row in persons}
    first_id_by_key = {}

    def find_root(person_id):
        while parent[person_id] != person_id:
            person_id = parent[person_id]
        return person_id

    for row in persons:
        for match_key in get_match_keys(row):
            low, high = sorted(
                (
                    find_root(row["id"]),
                    find_root(first_id_by_key.setdefault(match_key, row["id"])),
                )
            )
            parent[high] = low
    group_sizes = Counter(map(find_root, parent))
    owner_ids = (row["owner_id"] for row in read_rows(any_folder, "houses"))
    house_counts = Counter(
        find_root(owner_id) for owner_id in owner_ids if owner_id in parent
    )
    result_df = person_identity_groups(spark, any_folder)
    assert values(result_df, *result_df.columns) == [
        (
            member_id,
            find_root(member_id),
            group_sizes[find_root(member_id)],
            house_counts[find_root(member_id)],
        )
        for member_id in sorted(parent)
    ]


def test_transitive_matches_across_keys_form_one_group(spark):
    birthday = date(1990, 1, 1)
    persons = [
        person(4, national_code="007", place_of_birth="{}"),
        person(3, national_code="7", birthday=birthday, place_of_birth="[1]"),
        person(
            9, birthday=birthday, place_of_birth="[1]", f_name="Éva", l_name="Van Lee"
        ),
        person(
            2, birthday=birthday, place_of_birth=None, f_name=" ÉVA", l_name="van lee "
        ),
        person(
            1, birthday=birthday, place_of_birth=None, f_name="Éva Van", l_name="Lee"
        ),
        person(5, place_of_birth="{}"),
    ]
    result_df = resolve_identities(
        create_df(spark, PERSONS_SCHEMA, persons),
        create_df(spark, HOUSES_SCHEMA, [house(1, owner_id=4, area=None)]),
    )
    assert values(result_df, "id", "group_id", "group_houses") == [
        *((1, 1, 0), (2, 2, 1), (3, 2, 1)),
        *((4, 2, 1), (5, 5, 0), (9, 2, 1)),
    ]
