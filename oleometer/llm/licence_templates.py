"""Default templates for detecting licence names and notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A text pattern that identifies a licence.

    A passage matches if at least a `coverage` fraction of the template's words appear within `drift` words of their
    expected positions and it contains all `key_phrases` verbatim.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...]
    coverage: float = 0.8
    drift: int = 3
    kind: str = "notice"

    @classmethod
    def phrase(cls, label: str, text: str, kind: str = "tag") -> "Template":
        """Create a template for a short phrase that must match exactly."""
        return cls(label, text, (text,), coverage=1.0, drift=0, kind=kind)


# Names of the four most common licence families.
FAMILY_NAMES = (
    Template.phrase("gpl", "GNU General Public License", "family"),
    Template.phrase("apache", "Apache License", "family"),
    Template.phrase("cc-by", "CC BY", "family"),
    Template.phrase("mit", "MIT License", "family"),
)

# Short tags that identify a specific licence or indicate that none is granted.
TAGS = (
    Template.phrase("all-rights-reserved", "All rights reserved"),
    Template.phrase("apache-2.0", "Apache License, Version 2.0"),
    Template.phrase("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    Template.phrase("bsd", "SPDX-License-Identifier: BSD"),
    Template.phrase("cc-by-nc", "CC BY-NC"),
    Template.phrase("cc-by-nd", "CC BY-ND"),
    Template.phrase("cc-by-sa", "CC BY-SA"),
    Template.phrase("cc0", "CC0 1.0"),
    Template.phrase("gpl-2.0", "GNU General Public License, version 2"),
    Template.phrase("gpl-3.0", "GNU General Public License, version 3"),
    Template.phrase("mit", "SPDX-License-Identifier: MIT"),
)

# Opening text of the standard notice for each public licence.
NOTICES = (
    Template(
        "agpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero"
        " General Public License as published by the Free Software Foundation",
        ("Affero General Public License",),
    ),
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License. You may obtain a copy of the License at",
        ("Apache", "in compliance with"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        ("Creative Commons Attribution",),
    ),
    Template(
        "cc-by-nc",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        ("Creative Commons Attribution-NonCommercial",),
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
        ("GNU General Public", "can redistribute"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "lgpl",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation",
        ("Lesser General Public License",),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        ' associated documentation files (the "Software"), to deal in the Software without restriction',
        ("is hereby granted", "free of charge", "without restriction"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
        " was not distributed with this file, You can obtain one at",
        ("Mozilla Public License",),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
)

TEMPLATES = FAMILY_NAMES + TAGS + NOTICES
