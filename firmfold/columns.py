"""Column names shared by the whole library."""

ID = "unique_id"
NAME = "tv_name_regulatized"
COUNTRY = "tv_country_code"
CLUSTER = "cluster_id"
PROBABILITY = "match_probability"
RECORDS = "records"
MENTION_ID = "mention_id"
SOURCE = "source_system"

ID_L, ID_R = f"{ID}_l", f"{ID}_r"
NAME_L, NAME_R = f"{NAME}_l", f"{NAME}_r"
COUNTRY_L = f"{COUNTRY}_l"
COUNTRY_R = f"{COUNTRY}_r"

PAIR = [ID_L, ID_R]
REQUIRED_COLUMNS = (NAME, COUNTRY)
RESULT_COLUMNS = (
    CLUSTER,
    ID,
    NAME,
    COUNTRY,
    "representative_name",
    "representative_country",
    "is_representative",
)
