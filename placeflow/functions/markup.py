"""Extract raw fields from place pages in Python, since Spark has no HTML parser. Values are interpreted in SQL."""

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from placeflow.functions.workers import apply_arrow_udf

# CSS classes of the rating, counter title and counter value spans, and of the photo container div.
SPAN_CLASSES = {"num_star": "ratings", "info_tit": "titles", "info_num": "counts"}
PHOTO_BOARD_CLASS = "inner_board"
# Truncate numeric entities to avoid Python's integer parsing limit. Eight digits already exceed the Unicode range.
_LONG_NUMBER_ENTITY = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def extract_page_fields(html: Column | str) -> Column:
    """Return a struct of the page's `ratings`, `titles` and `counts`, each in document order, and its first `photo`."""
    return_type = "struct<ratings: array<string>, titles: array<string>, counts: array<string>, photo: string>"
    return apply_arrow_udf(read_pages, return_type, make_valid_utf8(html))


def read_pages(pages: pa.Array) -> pa.Array:
    fields = [
        *((name, pa.list_(pa.string())) for name in SPAN_CLASSES.values()),
        ("photo", pa.string()),
    ]
    return pa.array(
        [_PlacePageParser().read(html or "") for html in pages.to_pylist()],
        pa.struct(fields),
    )


class _PlacePageParser(HTMLParser):
    """Track each element's start and end offsets in the page text. An end tag also closes any open descendants."""

    def __init__(self):
        super().__init__()
        self.text = []
        self.open_elements = []
        self.open_tags = Counter()
        self.spans = {name: [] for name in SPAN_CLASSES.values()}
        self.board = None
        self.photo = None

    def read(self, html: str) -> dict:
        self.feed(_LONG_NUMBER_ENTITY.sub(r"&#\1", html))
        self.close()
        texts = {
            name: ["".join(self.text[span["start"] : span["end"]]) for span in spans]
            for name, spans in self.spans.items()
        }
        return {**texts, "photo": self.photo}

    def parse_marked_section(self, i, report=1):
        """Treat '<![' as the start of a comment, as browsers do. The base class fails on most such input."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag, attrs):
        element = {"tag": tag, "start": len(self.text), "end": None}
        self.open_elements.append(element)
        self.open_tags[tag] += 1
        if tag == "span":
            for css_class in (
                SPAN_CLASSES.keys() & _get_attribute(attrs, "class").split()
            ):
                self.spans[SPAN_CLASSES[css_class]].append(element)
        elif (
            tag == "div"
            and not self.board
            and PHOTO_BOARD_CLASS in _get_attribute(attrs, "class").split()
        ):
            self.board = element
        elif (
            tag == "img" and not self.photo and self.board and self.board["end"] is None
        ):
            src = _get_attribute(attrs, "src")
            self.photo = src if src.startswith("http") else None

    def handle_endtag(self, tag):
        while self.open_tags[tag]:
            element = self.open_elements.pop()
            element["end"] = len(self.text)
            self.open_tags[element["tag"]] -= 1
            if element["tag"] == tag:
                break

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            self.text.append(data)


def _get_attribute(attrs: list[tuple], name: str) -> str:
    return next((value or "" for key, value in attrs if key == name), "")
