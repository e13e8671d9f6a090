"""DuckDB reference queries for the ``acquisition`` jobs."""

# ``bodies`` holds each response's document array, or null if the body is malformed.
# ``documents`` has one row per document.
DOCUMENTS_CTES = """
arrays AS (
    SELECT response_id, fetched_at, CASE WHEN json_valid(body) THEN
        CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END END AS items
    FROM poi_responses
), bodies AS (
    SELECT response_id, fetched_at, CASE WHEN
        len(list_filter(items, lambda item: json_type(item) = 'OBJECT')) = len(items) THEN items
    END AS items
    FROM arrays
), documents AS (
    SELECT response_id, fetched_at, (pos - 1)::INT AS pos,
        (doc ->> '$.ID')::BIGINT AS station_id,
        (doc ->> '$.AddressInfo.Latitude')::DOUBLE AS latitude,
        (doc ->> '$.AddressInfo.Longitude')::DOUBLE AS longitude,
        nullif(doc ->> '$.AddressInfo.Town', '') AS town,
        nullif(doc ->> '$.AddressInfo.StateOrProvince', '') AS state_or_province,
        nullif(doc ->> '$.AddressInfo.Postcode', '') AS postcode,
        nullif(doc ->> '$.AddressInfo.Country.Title', '') AS country_title,
        nullif(doc ->> '$.AddressInfo.AccessComments', '') AS access_comments,
        CASE WHEN json_type(doc, '$.Connections') = 'ARRAY'
            THEN json_array_length(doc, '$.Connections')::INT END AS connection_count,
        (doc ->> '$.NumberOfPoints')::INT AS number_of_points,
        (doc ->> '$.StatusType.IsOperational')::BOOLEAN AS is_operational,
        nullif(doc ->> '$.DateLastVerified', '') AS date_last_verified,
        nullif(doc ->> '$.DateCreated', '') AS date_created,
        nullif(doc ->> '$.UsageCost', '') AS usage_cost,
        (doc ->> '$.UsageType.IsPayAtLocation')::BOOLEAN AS is_pay_at_location,
        (doc ->> '$.UsageType.IsMembershipRequired')::BOOLEAN AS is_membership_required,
        nullif(doc ->> '$.OperatorInfo.Title', '') AS operator_title
    FROM (
        SELECT response_id, fetched_at, unnest(items) AS doc, generate_subscripts(items, 1) AS pos
        FROM bodies
    )
)"""

ACQUIRE_STATIONS = f"WITH {DOCUMENTS_CTES} SELECT * EXCLUDE (fetched_at) FROM documents"

FLATTEN_DOCUMENTS = """
SELECT delivery_id, fetched_at, station_id, address_info.latitude, address_info.longitude,
    address_info.town AS city, address_info.state_or_province AS state,
    address_info.postcode AS postal_code, address_info.country.title AS country,
    address_info.access_comments, len(connections)::INT AS connection_count,
    number_of_points AS num_charging_points, status_type.is_operational,
    date_last_verified AS last_verified_date, date_created AS creation_date, usage_cost,
    usage_type.is_pay_at_location, usage_type.is_membership_required,
    operator_info.title AS operator
FROM poi_feed
"""
