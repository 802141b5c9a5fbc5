"""Standard licence notices and distinctive licence clauses, keyed by SPDX identifier."""

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.literals import literal_table

_NOTICE_TEXTS = {
    "LicenseRef-All-Rights-Reserved": [
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ],
    "MIT": [
        "under the MIT License",
        "under the terms of the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": [
        "BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ],
    "ISC": [
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "MPL-2.0": [
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License, version 2.0",
        "Mozilla Public License 2.0",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero"],
}

# Clauses that identify a licence's full text without its name. Related licences are nearly identical and the copyright
# holder varies between copies, so these passages name no holder and appear in no related licence.
_CLAUSES = {
    "BSD-2-Clause": [
        # The longer BSD licences also contain both conditions and the disclaimer, with extra conditions in between.
        # Including more words around this boundary would make them match too.
        "documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED",
    ],
    "BSD-3-Clause": [
        f"other materials provided with the distribution. {list_marker} {opening}"
        for list_marker in ("3.", "*")
        for opening in ("Neither the name", "The name of", "The names of")
    ],
    "Apache-2.0": [
        "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, "
        "irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display, publicly perform, "
        "sublicense, and distribute the Work and such Derivative Works in Source or Object form",
    ],
    "MPL-2.0": [
        "under intellectual property rights (other than patent or trademark) Licensable by such Contributor to use, "
        "reproduce, make available, modify, display, perform, distribute, and otherwise exploit its Contributions",
    ],
    "CC0-1.0": [
        "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders "
        "all of Affirmer's Copyright and Related Rights",
    ],
    "GPL-2.0": [
        "You may copy and distribute the Program (or a work based on it, under Section 2) in object code or executable "
        "form under the terms of Sections 1 and 2 above",
    ],
    "GPL-3.0": [
        "the special requirements of the GNU Affero General Public License, section 13, concerning interaction through "
        "a network will apply to the combination as such",
    ],
    "LGPL-2.1": [
        "a copy of the library already present on the user's computer system, rather than copying library functions "
        "into the executable",
    ],
    "LGPL-3.0": [
        "You may convey a Combined Work under terms of your choice that, taken together, effectively do not restrict "
        "modification of the portions of the Library contained in the Combined Work",
    ],
    "AGPL-3.0": [
        "if you modify the Program, your modified version must prominently offer all users interacting with it "
        "remotely through a computer network",
    ],
    "GFDL-1.3": [
        "The operator of an MMC Site may republish an MMC contained in the site under CC-BY-SA on the same site at any "
        "time before August 1, 2009, provided the MMC is eligible for relicensing",
    ],
}

# GNU licences as (identifier, name, versions).
_GNU_LICENSES = (
    ("GPL", "General Public License", ("2", "3")),
    ("LGPL", "Lesser General Public License", ("2.1", "3")),
    ("AGPL", "Affero General Public License", ("3",)),
    ("GFDL", "Free Documentation License", ("1.3",)),
)

# Creative Commons licence codes mapped to their full names, followed by the supported versions.
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")


def _build_notice_texts() -> dict[str, list[str]]:
    notices = dict(_NOTICE_TEXTS)
    for code, name, versions in _GNU_LICENSES:
        for version in versions:
            notices[f"{code}-{float(version)}"] = [
                f"GNU {name}, version {version}",
                f"GNU {name} v{version}",
                f"GNU {code} v{version}",
                f"GNU {name} as published by the Free Software Foundation, either version {version} of the License",
            ]
    for code, name in _CREATIVE_COMMONS_LICENSES.items():
        for version in _CREATIVE_COMMONS_VERSIONS:
            notices[f"CC-{code}-{version}"] = [
                f"CC {code} {version}",
                f"Creative Commons {name} {version}",
            ]
        # This is the only form of the licence name that appears in the version 3.0 legal code.
        notices[f"CC-{code}-3.0"].append(
            f"{name.replace('NoDerivatives', 'NoDerivs')} 3.0 Unported"
        )
    return {
        spdx_id: [*texts, *_CLAUSES.get(spdx_id, ())]
        for spdx_id, texts in notices.items()
    }


def build_license_templates(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of (`license`, `text`) templates for common software and content licences."""
    records = (
        {"license": spdx_id, "text": text}
        for spdx_id, notices in _build_notice_texts().items()
        for text in [*notices, f"License-Identifier: {spdx_id}"]
    )
    return literal_table(spark, records, "license string, text string")
