"""Catalogues of known licences as (``licence``, ``text``) rows. A licence may have multiple text variants."""

import itertools
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Files are named <licence>.txt or <licence>_<variant>.txt.
_LICENCE_TEXTS_DIR = Path(__file__).parent / "licence_texts"
# Text after this marker only explains how to apply the licence and is often omitted from copies.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Fragments used to generate common one-line licence notices.
_NOTICE_SUBJECTS = (
    "",
    *(
        f"This {noun} is"
        for noun in ("work", "project", "software", "file", "code", "content")
    ),
)
_NOTICE_VERBS = ("licensed", "released", "distributed", "published", "available")
_NOTICE_CONNECTORS = ("under", "under a", "under the", "under the terms of the")

# Abbreviations, full names and versions of the GNU and Creative Commons licence families.
_GNU_LICENCES = {
    "GPL": ("General Public License", ("2.0", "3.0")),
    "LGPL": ("Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("Affero General Public License", ("3.0",)),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}


def build_standard_catalogue(spark: SparkSession) -> DataFrame:
    """Build a catalogue of full open-source licence texts, headers of some long licences, and one-line notices.

    Licences are keyed by SPDX identifier. A bare "All rights reserved." maps to ``LicenseRef-All-Rights-Reserved``.
    """
    entries = [("LicenseRef-All-Rights-Reserved", "All rights reserved.")]
    for path in sorted(_LICENCE_TEXTS_DIR.glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        licence = path.stem.partition("_")[0]
        terms, end_marker, _ = text.partition(_END_OF_TERMS)
        for variant in dict.fromkeys([text, terms + end_marker, terms]):
            body = variant.partition("\n\n")[2]
            entries += [(licence, variant), (licence, body)]
    for licence, aliases in _names().items():
        entries.append((licence, f"SPDX-License-Identifier: {licence}"))
        entries += [
            (licence, " ".join(parts))
            for parts in itertools.product(
                _NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_CONNECTORS, aliases
            )
        ]
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*entries))), names=["licence", "text"])
    )


def read_catalogue_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue from a directory of ``<licence>.txt`` files, such as the SPDX licence list texts."""
    files = spark.read.text(path, wholetext=True)
    licence = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(licence.alias("licence"), F.col("value").alias("text"))


def _names() -> dict[str, list[str]]:
    """Map each SPDX identifier to the names used for that licence in notices."""
    aliases_by_licence = {
        "MIT": ["MIT License"],
        "ISC": ["ISC License"],
        "BSD-2-Clause": ["BSD 2-Clause License"],
        "BSD-3-Clause": ["BSD 3-Clause License"],
        "Apache-2.0": [
            "Apache License, Version 2.0",
            "Apache License 2.0",
            "Apache 2.0 License",
        ],
        "MPL-2.0": [
            "Mozilla Public License, Version 2.0",
            "Mozilla Public License 2.0",
        ],
        "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
        "Unlicense": [],
    }
    for short_name, (full_name, versions) in _GNU_LICENCES.items():
        for version in versions:
            short_version = version.removesuffix(".0")
            aliases_by_licence[f"{short_name}-{version}-only"] = [
                f"GNU {full_name}, version {short_version}",
                f"GNU {full_name} v{version}",
                f"{short_name}v{short_version}",
            ]
    for variant, (version, jurisdiction) in itertools.product(
        _CC_VARIANTS, _CC_VERSIONS.items()
    ):
        terms = "-".join(_CC_TERMS[term] for term in variant.split("-"))
        aliases_by_licence[f"CC-{variant}-{version}"] = [
            f"Creative Commons {terms} {version} {jurisdiction} License"
        ]
    return {
        licence: [licence, *aliases] for licence, aliases in aliases_by_licence.items()
    }
