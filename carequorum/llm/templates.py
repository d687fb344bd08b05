"""Match a page against its host's equivalence classes to extract the main text.

A class is valid if its tokens have a consistent order and each occurrence lies within a single slot
of the enclosing class (Arasu and Garcia-Molina, "Extracting structured data from web pages", 2003).
The nested valid classes form the template. All other text is data that fills its slots.
"""

from collections import Counter, defaultdict
from collections.abc import Container, Mapping, Sequence
from typing import NamedTuple

from carequorum.llm.markup import (
    ARTICLE,
    CLOSE,
    FURNITURE,
    HEADLINE,
    IN_ARTICLE,
    LEAF,
    MAIN,
    OPEN,
    REGION,
    TEXT,
    UNNAMED,
    Token,
)

# When locating the article, downweight text in repeated records such as comments and teasers,
# and upweight text in a slot that contains a headline.
_RECORD_WEIGHT = 0.25
_HEADLINE_WEIGHT = 2.0


class Skeleton(NamedTuple):
    """A page's token structure without the text. ``sizes`` counts non-boilerplate characters."""

    kinds: Sequence[int]
    keys: Sequence[int]
    flags: Sequence[int]
    sizes: Sequence[int]

    @classmethod
    def of(cls, tokens: Sequence[Token]) -> "Skeleton":
        kinds, keys, flags, texts = zip(*tokens)
        sizes = [
            0 if flag & FURNITURE else len(text) for flag, text in zip(flags, texts)
        ]
        return cls(kinds, keys, flags, sizes)


class Vote(NamedTuple):
    """A role's position within its class, nesting validity and slot size on one page."""

    role: int
    class_id: int
    place: int
    is_nested: bool
    slot_size: float


class _Block(NamedTuple):
    """The token indices of a data text block and of its innermost enclosing known region."""

    index: int
    slot: int
    is_record: bool


def assign_roles(keys: Sequence[int], steady: Container[int]) -> list[int]:
    """Assign a distinct role to each occurrence of a token whose count per page is constant."""
    occurrences = Counter()
    roles = list(keys)
    for index, key in enumerate(keys):
        if key in steady:
            roles[index] += occurrences[key]
            occurrences[key] += 1
    return roles


def compute_page_votes(
    page: Skeleton, class_by_key: Mapping[int, int], steady: Container[int]
) -> list[Vote]:
    """Validate class ordering and nesting on one page, and compute the slot sizes."""
    roles = assign_roles(page.keys, steady)
    members = _find_class_members(page, class_by_key)
    positions: dict[int, tuple[int, int]] = {}
    class_sizes = Counter()
    for index in members:
        if roles[index] not in positions:
            class_id = class_by_key[page.keys[index]]
            positions[roles[index]] = class_id, class_sizes[class_id]
            class_sizes[class_id] += 1

    invalid = _find_misnested_classes(
        [positions[roles[index]] for index in members], class_sizes
    )
    valid_roles = {
        role for role, (class_id, _) in positions.items() if class_id not in invalid
    }
    sizes = _compute_slot_sizes(
        page, roles, _find_data_blocks(page, roles, valid_roles, steady)
    )
    return [
        Vote(role, class_id, position, class_id not in invalid, sizes.get(role, 0.0))
        for role, (class_id, position) in positions.items()
    ]


def main_text(
    tokens: Sequence[Token], template: Mapping[int, float], steady: Container[int]
) -> str:
    """Extract the text in the article's slots. ``template`` maps each role to its slot size."""
    page = Skeleton.of(tokens)
    roles = assign_roles(page.keys, steady)
    blocks = _find_data_blocks(page, roles, template, steady)
    regions = {role for role, kind in zip(roles, page.kinds) if kind == OPEN}
    all_blocks = _find_data_blocks(page, roles, regions, set(page.keys))
    # If the markup identifies a single article, search for the body only inside it.
    article_blocks = [
        block for block in all_blocks if page.flags[block.index] & IN_ARTICLE
    ]
    mask = IN_ARTICLE * any(not block.is_record for block in article_blocks)
    slots = [index for index, flags in enumerate(page.flags) if flags & mask == mask]
    body = max(slots, key=lambda index: template.get(roles[index], 0.0))
    if body and template.get(roles[body]):
        start, end = _find_article_span(page, roles, body, ARTICLE)
        blocks = _drop_inserted_blocks(page, blocks, body)
    else:
        # The template does not locate the article, so fall back to this page's slot sizes.
        unassigned = {
            i for i, slot, _ in blocks if not slot and page.flags[i] & mask == mask
        }
        blocks = [
            block for block in all_blocks if block.index in unassigned
        ] or all_blocks
        sizes = _compute_slot_sizes(page, roles, article_blocks if mask else blocks)
        body = roles.index(max(sizes, key=sizes.get, default=roles[0]))
        start, end = _find_article_span(page, roles, body, ARTICLE | MAIN)

    candidates = [block.index for block in blocks if block.index < end]
    headlines = [index for index in candidates if page.flags[index] & HEADLINE]
    return "\n\n".join(
        tokens[i].text for i in candidates if i >= start or i in headlines[-1:]
    )


def _find_class_members(page: Skeleton, class_by_key: Mapping[int, int]) -> list[int]:
    """Return the indices of tokens in a class. Text qualifies only if it shares its markup's class.

    A line that many articles happen to share forms its own class, so it is still treated as data.
    """
    members, class_stack, leaf_class = [], [], None
    for index, (kind, key) in enumerate(zip(page.kinds, page.keys)):
        class_id = class_by_key.get(key)
        if class_id is not None and (
            kind != TEXT or class_id in (leaf_class, class_stack[-1])
        ):
            members.append(index)
        leaf_class = class_id if kind == LEAF else None
        if kind == OPEN:
            class_stack.append(class_id)
        elif kind == CLOSE:
            class_stack.pop()
    return members


def _find_misnested_classes(
    sequence: list[tuple[int, int]], class_sizes: Mapping[int, int]
) -> set[int]:
    """Return the classes that are out of order or span a token of their enclosing class."""
    invalid: set[int] = set()
    expected: dict[int, int] = {}
    for class_id, position in sequence:
        if class_id in invalid:
            continue
        while class_id in expected and next(reversed(expected)) != class_id:
            invalid.add(expected.popitem()[0])
        if expected.pop(class_id, 0) != position:
            invalid.add(class_id)
        elif position + 1 < class_sizes[class_id]:
            expected[class_id] = position + 1
    return invalid | set(expected)


def _find_data_blocks(
    page: Skeleton,
    roles: list[int],
    known_roles: Container[int],
    steady: Container[int],
) -> list[_Block]:
    """Assign each non-boilerplate text not in ``known_roles`` to the slot of a known region.

    A region is a record if it repeats on the page or its count is known to vary across pages.
    """
    role_counts = Counter(roles)
    blocks, slot_stack = [], [(0, False)]
    for index, (kind, key, flags, size) in enumerate(zip(*page)):
        slot, is_record = slot_stack[-1]
        if kind == OPEN and flags & REGION:
            is_known = roles[index] in known_roles
            is_repeated = role_counts[roles[index]] > 1 or (
                is_known and key not in steady
            )
            slot_stack.append((index if is_known else slot, is_record or is_repeated))
        elif kind == OPEN:
            slot_stack.append(slot_stack[-1])
        elif kind == CLOSE:
            slot_stack.pop()
        elif size and roles[index] not in known_roles:
            blocks.append(_Block(index, slot, is_record))
    return blocks


def _compute_slot_sizes(
    page: Skeleton, roles: list[int], blocks: list[_Block]
) -> dict[int, float]:
    """Return the weighted text length of each role with a non-empty slot."""
    sizes = defaultdict(float)
    for index, slot, is_record in blocks:
        sizes[roles[slot]] += page.sizes[index] * (_RECORD_WEIGHT if is_record else 1.0)
    for role in {
        roles[slot] for index, slot, _ in blocks if page.flags[index] & HEADLINE
    }:
        sizes[role] *= _HEADLINE_WEIGHT
    return sizes


def _drop_inserted_blocks(
    page: Skeleton, blocks: list[_Block], body: int
) -> list[_Block]:
    """Drop non-article blocks in other named template regions that open after the body starts.

    Text directly inside such a region is an ad or a notice; records after the body are comments.
    """
    body_indices = [
        block.index for block in blocks if page.keys[block.slot] == page.keys[body]
    ] or [body]

    def is_inserted(index: int, slot: int, is_record: bool) -> bool:
        is_other_region = (
            page.keys[slot] != page.keys[body] and not page.flags[slot] & UNNAMED
        )
        is_non_article = page.flags[index] & REGION or (
            is_record and slot > body_indices[-1]
        )
        return is_other_region and slot > body_indices[0] and is_non_article

    return [block for block in blocks if not is_inserted(*block)]


def _find_article_span(
    page: Skeleton, roles: list[int], body: int, wrapper_flags: int
) -> tuple[int, int]:
    """Return the token span of the body's wrapper or, if none, of all elements matching the body."""
    starts, ends = [], {}
    for index, kind in enumerate(page.kinds):
        if kind == OPEN:
            starts.append(index)
        elif kind == CLOSE:
            ends[starts.pop()] = index
    # Inner elements close first, so the first wrapper found is the innermost.
    for start, end in ends.items():
        if start <= body < end and page.flags[start] & wrapper_flags:
            return start, end
    match_keys = roles if page.flags[body] & UNNAMED else page.keys
    body_starts = [start for start in ends if match_keys[start] == match_keys[body]]
    return body_starts[0], ends[body_starts[-1]]
