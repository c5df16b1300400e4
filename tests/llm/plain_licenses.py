"""Reference license scanner that scores every passage against every template, without Spark, pruning or an index."""

import math
import re
from collections import Counter

from gridmill.llm.license_matching import build_templates
from gridmill.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    DISCRIMINATIVE_WORDS,
    UNKNOWN,
)

FILE, PASSAGE, LINE = range(3)


def normalize_license_text(text):
    text = re.sub(r"\blicen[cs]ed?\b", "license", text.lower())
    return re.sub(
        r"(?<=\d)\.0\b", "", re.sub(r"(?:\b|(?<=gpl))v\.? ?(?=\d)", " version ", text)
    )


def terms(text):
    return re.findall(r"[^\W\d_]+", normalize_license_text(text))


def versions(text):
    explicit_versions = re.findall(
        r"version[\s#*/]*(\d+(?:\.\d+)?)", normalize_license_text(text)
    )
    return set(
        explicit_versions[:1]
        or re.findall(r"\d+(?:\.\d+)?", normalize_license_text(text))
    )


def statements(text, is_license_file):
    if is_license_file:
        yield [(FILE, text)]
    for paragraph in re.split(r"\n[ \t\r\f#*/;-]*\n", normalize_license_text(text)):
        yield [(PASSAGE, paragraph)]
        for sentence in re.split(
            r"(?<=[.!?])\s++(?!\d)|:[ \t\r]*\n|:\s+(?=[-*•] |\d\. )", paragraph
        ):
            yield [
                (PASSAGE, sentence),
                *((LINE, line) for line in sentence.split("\n") if "\n" in sentence),
            ]


class LicenseScanner:
    def __init__(self, license_texts, min_similarity):
        self.n_licenses = len(license_texts)
        self.min_similarity = min_similarity
        templates = list(build_templates(license_texts))
        self.users = Counter(
            term
            for _, term in {
                (t.license, term) for t in templates for term in terms(t.text)
            }
        )
        self.units = {template: self.unit(template.text) for template in templates}

    def unit(self, text):
        def idf(term):
            return math.log((self.n_licenses + 1) / (self.users.get(term, 1) + 0.5))

        weights = {
            term: (1 + math.log(count)) * idf(term)
            for term, count in Counter(terms(text)).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def matches(self, scope, text):
        text_vector = self.unit(text)
        for template, template_vector in self.units.items():
            shared_terms = text_vector.keys() & template_vector.keys()
            similarity = round(
                sum(text_vector[term] * template_vector[term] for term in shared_terms),
                9,
            )
            if similarity < self.min_similarity:
                continue
            keywords_match = not template.notice or not (
                text_vector.keys() ^ template_vector.keys()
            ) & set(DISCRIMINATIVE_WORDS)
            is_consistent = keywords_match and versions(template.text) & versions(
                template.license
            ) <= versions(text)
            name_terms = set(terms(template.license)) & template_vector.keys()
            is_distinctive = (
                not shared_terms < name_terms
                if len(shared_terms) > 1
                else is_consistent and not shared_terms <= name_terms
            )
            if (
                similarity >= 0.9
                if scope == FILE
                else is_distinctive and not template.files_only
            ):
                yield is_consistent, similarity, template, scope

    def named(self, text, is_license_file):
        """Return the licenses detected in ``text`` and their highest similarity score."""
        best_matches = []
        for candidates in statements(text, is_license_file):
            matches = [
                match for candidate in candidates for match in self.matches(*candidate)
            ]
            best_matches.append(
                [
                    match
                    for match in matches
                    if match[:2] == max(other[:2] for other in matches)
                ]
            )
        clause_counts = Counter(
            template[:2]
            for template in {match[2] for matches in best_matches for match in matches}
        )

        findings = []
        for matches in best_matches:
            complete_matches = [
                (
                    -template.n_clauses,
                    template.license if is_consistent else UNKNOWN,
                    scope,
                    similarity,
                )
                for is_consistent, similarity, template, scope in matches
                if clause_counts[template[:2]] == template.n_clauses
            ]
            for _, name, scope, similarity in sorted(complete_matches)[:1]:
                if not (
                    is_license_file and name == ALL_RIGHTS_RESERVED and scope != FILE
                ):
                    rank = {UNKNOWN: 3, ALL_RIGHTS_RESERVED: 4}.get(
                        name, scope if is_license_file else PASSAGE
                    )
                    findings.append((rank, name, similarity))
        top_findings = [
            finding for finding in findings if finding[0] == min(findings)[0]
        ]
        names = {name for _, name, _ in top_findings} or (
            {UNKNOWN} if is_license_file else set()
        )
        return names, max((similarity for *_, similarity in top_findings), default=None)


def scan_files(files, license_texts, min_similarity):
    """Return the expected ``scan_licenses`` rows, assuming license files are those with ``LICENSE`` in their path."""
    scanner = LicenseScanner(license_texts, min_similarity)
    detections = {
        path: scanner.named(text, "LICENSE" in path) for _, path, text in files
    }
    rows = []
    for doc_id, path, _ in files:
        sources, folder = [path] if detections[path][0] else [], None
        origin = "license_file" if "LICENSE" in path else "notice"
        while not sources and folder != "":
            folder = (folder or path).rpartition("/")[0]
            sources = [
                other
                for other in detections
                if "LICENSE" in other and other.rpartition("/")[0] == folder
            ]
            origin = "inherited" if sources else "none"
        names = {name for source in sources for name in detections[source][0]}
        expression = (
            " AND ".join(sorted(names - {ALL_RIGHTS_RESERVED} or names)) or None
        )
        similarity = max(
            (detections[source][1] for source in sources if detections[source][1]),
            default=None,
        )
        rows.append(
            (doc_id, path, expression, origin, similarity, folder if sources else None)
        )
    return rows
