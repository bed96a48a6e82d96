"""Great-circle distances and lookups for Brazilian state names and regions."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelscope.functions.columns import ColumnLike, as_column, translate
from parcelscope.functions.numbers import TWO_PLACES

EARTH_RADIUS_KM = 6371
OTHER_REGION = "Outros"


class State(NamedTuple):
    """A state's display name, region and map marker coordinates."""

    name: str
    region: str
    lat: float
    lng: float


# Brazil's 26 states and its federal district, by code.
STATES = {
    "AC": State("Acre", "Norte", -9.02, -70.81),
    "AL": State("Alagoas", "Nordeste", -9.57, -36.55),
    "AM": State("Amazonas", "Norte", -3.97, -62.00),
    "AP": State("Amapá", "Norte", 1.41, -51.77),
    "BA": State("Bahia", "Nordeste", -12.96, -41.70),
    "CE": State("Ceará", "Nordeste", -5.20, -39.53),
    "DF": State("Distrito Federal", "Centro-Oeste", -15.78, -47.93),
    "ES": State("Espírito Santo", "Sudeste", -19.19, -40.34),
    "GO": State("Goiás", "Centro-Oeste", -15.98, -49.86),
    "MA": State("Maranhão", "Nordeste", -5.42, -45.44),
    "MG": State("Minas Gerais", "Sudeste", -18.10, -44.38),
    "MS": State("Mato Grosso do Sul", "Centro-Oeste", -20.51, -54.54),
    "MT": State("Mato Grosso", "Centro-Oeste", -12.64, -55.42),
    "PA": State("Pará", "Norte", -3.79, -52.48),
    "PB": State("Paraíba", "Nordeste", -7.28, -36.72),
    "PE": State("Pernambuco", "Nordeste", -8.38, -37.86),
    "PI": State("Piauí", "Nordeste", -6.60, -42.28),
    "PR": State("Paraná", "Sul", -24.89, -51.55),
    "RJ": State("Rio de Janeiro", "Sudeste", -22.25, -42.66),
    "RN": State("Rio Grande do Norte", "Nordeste", -5.81, -36.59),
    "RO": State("Rondônia", "Norte", -10.83, -63.34),
    "RR": State("Roraima", "Norte", 1.99, -61.33),
    "RS": State("Rio Grande do Sul", "Sul", -30.17, -53.50),
    "SC": State("Santa Catarina", "Sul", -27.45, -50.95),
    "SE": State("Sergipe", "Nordeste", -10.57, -37.45),
    "SP": State("São Paulo", "Sudeste", -22.19, -48.79),
    "TO": State("Tocantins", "Norte", -9.46, -48.26),
}


def state_field(
    code: ColumnLike, field: str, states: Mapping[str, State] = STATES
) -> Column:
    """Look up a :class:`State` field by state code; null for an unknown code."""
    return translate(
        code, {key: getattr(state, field) for key, state in states.items()}
    )


def state_name(code: ColumnLike, states: Mapping[str, State] = STATES) -> Column:
    """Return the state's name, falling back to the code if it is unknown."""
    return F.coalesce(state_field(code, "name", states), code)


def state_region(code: ColumnLike, states: Mapping[str, State] = STATES) -> Column:
    """Return the state's region; ``OTHER_REGION`` for an unknown code, null for a null code."""
    region = F.coalesce(state_field(code, "region", states), F.lit(OTHER_REGION))
    return F.when(as_column(code).isNotNull(), region)


def haversine_km(
    lat_a: ColumnLike, lng_a: ColumnLike, lat_b: ColumnLike, lng_b: ColumnLike
) -> Column:
    """Compute great-circle km from degrees, to two decimal places; null if a coordinate is null."""

    def haversine(start: ColumnLike, end: ColumnLike) -> Column:
        return F.pow(F.sin(F.radians(as_column(end) - as_column(start)) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    hav_angle = haversine(lat_a, lat_b) + cos_lat_product * haversine(lng_a, lng_b)
    # Clamp to asin's domain to guard against float error; least() would turn a null into 1.
    hav_angle = F.when(hav_angle > 1, 1.0).otherwise(F.abs(hav_angle))
    return (F.asin(F.sqrt(hav_angle)) * (2 * EARTH_RADIUS_KM)).cast(TWO_PLACES)
