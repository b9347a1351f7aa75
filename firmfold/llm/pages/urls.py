"""Spark column expressions for parsing URLs."""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common multi-label public suffixes. Any single label is also treated as a suffix.
PUBLIC_SUFFIXES = tuple(
    "ac.uk blogspot.com co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx "
    "com.tr com.tw github.io gov.uk net.au org.au org.uk".split()
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_IP_ADDRESS = r"^([0-9.]+|\[.*\])$"


def host_of(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z.

    Returns an empty string if the URL is null or lacks ``://``.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``; empty if the URL is null or lacks ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def bare_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot, none of which identifies a different site."""
    return F.regexp_replace(host, r"^.*@|\.?(:[0-9]*)?$", "")


def suffix_and_domain(host: Column, suffixes: Sequence[str]) -> tuple[Column, Column]:
    """Return a bare host's longest public suffix and registered domain (the suffix plus one label).

    An IP address is treated as its own domain, with an empty suffix.
    """
    suffix_pattern = "|".join([*map(re.escape, suffixes), "[^.]*"])
    is_ip = host.rlike(_IP_ADDRESS)
    longest_suffix = F.regexp_extract(host, rf"(?:^|\.)({suffix_pattern})$", 1)
    domain = F.substring_index(host, ".", -2)
    for num_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        length_matches = F.size(F.split(longest_suffix, r"\.")) == num_labels
        domain = F.when(
            length_matches, F.substring_index(host, ".", -num_labels - 1)
        ).otherwise(domain)
    return F.when(is_ip, "").otherwise(longest_suffix), F.when(is_ip, host).otherwise(
        domain
    )
