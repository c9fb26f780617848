"""Schemas and feature specs for the census income dataset."""

from foldwise.spec import FeatureSpec

# The columns that describe a person, in file order.
PERSON_SCHEMA = """
    age DOUBLE, workclass STRING, fnlwgt DOUBLE, education STRING, education_num DOUBLE,
    marital_status STRING, occupation STRING, relationship STRING, race STRING, sex STRING,
    capital_gain DOUBLE, capital_loss DOUBLE, hours_per_week DOUBLE, native_country STRING
"""

# Census CSV schema: the person columns followed by the income label.
CENSUS_SCHEMA = f"{PERSON_SCHEMA}, income STRING"

# The label and features of the income models.
CENSUS = FeatureSpec(
    label="income",
    numeric=(
        "age",
        "fnlwgt",
        "education_num",
        "capital_gain",
        "capital_loss",
        "hours_per_week",
    ),
    categorical=("workclass", "education", "relationship", "race", "sex"),
    key="record_id",
    classes=("<=50K", ">50K"),
    non_negative=True,
)

# Feature spec for scoring new, unlabelled forms.
ARRIVALS = CENSUS.unlabelled("arrival_id")
