"""A slow, simple reference parser built on the standard library's ``HTMLParser``, used to verify the fast parser."""

from html.parser import HTMLParser
from itertools import count


class Node:
    """A DOM element, or a text node if ``tag`` is None. ``place`` is its position in document order."""

    places = count()

    def __init__(self, parent, tag=None, attributes=(), text=None):
        self.tag = tag
        self.attributes = {name: value or "" for name, value in reversed(attributes)}
        self.text = text
        self.parent, self.children, self.place = parent, [], next(self.places)
        if parent:
            parent.children.append(self)

    def below(self, tag, css_class=None):
        for child in self.children:
            if child.tag == tag and (
                css_class is None
                or css_class in child.attributes.get("class", "").split()
            ):
                yield child
            yield from child.below(tag, css_class)

    def own_texts(self):
        return [child for child in self.children if child.tag is None]


def first(text_nodes):
    return min(text_nodes, key=lambda node: node.place).text if text_nodes else None


class Document(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.open = [Node(None, "document")]
        self.root = self.open[0]
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        node = Node(self.open[-1], tag, attrs)
        if tag not in ("br", "img", "meta"):
            self.open.append(node)

    def handle_endtag(self, tag):
        if any(node.tag == tag for node in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        Node(self.open[-1], text=data)

    def cards(self):
        anchors = {
            a
            for dl in self.root.below("div", "dl")
            for gl in dl.below("div", "gl")
            for a in gl.below("a")
        }
        cards = []
        for anchor in sorted(anchors, key=lambda node: node.place):
            card = {"href": anchor.attributes.get("href")}
            for field, css_class in (("name", "l"), ("price", "p"), ("address", "at")):
                card[field] = first(
                    [
                        text
                        for div in anchor.below("div", css_class)
                        for text in div.below(None)
                    ]
                )
            if card["href"] is not None:
                cards.append(
                    {field: value for field, value in card.items() if value is not None}
                )
        return cards

    def link(self, link_text):
        anchors = [
            a for a in self.root.below("a") if link_text in (first(a.own_texts()) or "")
        ]
        return anchors[0].attributes.get("href") if anchors else None

    def price(self):
        price_spans = [
            s
            for s in self.root.below("span")
            if s.attributes.get("class") == s.attributes.get("id") == "xprice"
        ]
        return first(
            [
                text
                for s in price_spans
                for child in s.children
                if child.tag == "span"
                for text in child.own_texts()
            ]
        )

    def labelled_values(self, labels):
        nodes_by_label = {}
        for div in self.root.below("div"):
            next_siblings = [
                node
                for node in div.parent.children
                if node.tag == "div" and node.place > div.place
            ]
            for label in labels:
                if label in (first(div.own_texts()) or ""):
                    nodes_by_label.setdefault(label, []).extend(
                        text
                        for sibling in next_siblings
                        for text in sibling.own_texts()
                    )
        return {
            label: first(text_nodes)
            for label, text_nodes in nodes_by_label.items()
            if text_nodes
        }
