"""Default templates for detecting licence names and notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """The wording of a licence notice and the key phrases that a text must match exactly.

    A template without key phrases is a bare licence *name* and must match in full.
    """

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


# The names of licence families.
NAME_TEMPLATES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)


def _gnu_templates(label: str, name: str, version: str) -> tuple[Template, Template]:
    key_phrases = (name, f"version {version}")
    header = (
        "is free software: you can redistribute it and/or modify it under the terms of the "
        f"{name} as published by the Free Software Foundation, either version {version} "
        "of the License"
    )
    short_notice = f"licensed under the {name}, version {version}"
    return Template(label, header, key_phrases), Template(
        label, short_notice, key_phrases
    )


def _creative_commons_template(terms: str, version: str) -> Template:
    name = f"CC {terms} {version}"
    return Template(f"cc-{terms.lower()}-{version}", f"licensed under {name}", (name,))


# The standard headers or opening grants of common licences, and their usual one-line notices.
NOTICE_TEMPLATES = (
    *_gnu_templates("gpl-2.0", "GNU General Public License", "2"),
    *_gnu_templates("gpl-3.0", "GNU General Public License", "3"),
    *_gnu_templates("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    *_gnu_templates("lgpl-3.0", "GNU Lesser General Public License", "3"),
    *_gnu_templates("agpl-3.0", "GNU Affero General Public License", "3"),
    *(
        _creative_commons_template(terms, version)
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for version in ("3.0", "4.0")
    ),
    Template("cc0-1.0", "CC0 1.0 Universal", ("CC0 1.0",)),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template("mit", "Released under the MIT License", ("MIT License", "under")),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted, provided that the above copyright notice",
        ("with or without fee", "provided that"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    Template("all-rights-reserved", "All rights reserved", ("All rights reserved",)),
)
