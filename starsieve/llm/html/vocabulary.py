"""HTML tags, ARIA roles and class/id keywords used to parse pages and detect boilerplate."""

# Block-level elements, which delimit text blocks.
BLOCK_TAGS = {
    "address",
    "article",
    "aside",
    "blockquote",
    "body",
    "caption",
    "center",
    "dd",
    "details",
    "dialog",
    "div",
    "dl",
    "dt",
    "fieldset",
    "figcaption",
    "figure",
    "footer",
    "form",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "header",
    "hgroup",
    "hr",
    "html",
    "legend",
    "li",
    "main",
    "menu",
    "nav",
    "ol",
    "p",
    "pre",
    "search",
    "section",
    "summary",
    "table",
    "tbody",
    "td",
    "tfoot",
    "th",
    "thead",
    "tr",
    "ul",
}

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Prose elements, which are grouped with their siblings when computing text density.
PROSE_TAGS = {*HEADING_TAGS, "blockquote", "p", "pre"}

# Inline elements whose misnested end tag does not close block elements opened inside them.
PHRASING_TAGS = {
    "b",
    "code",
    "em",
    "font",
    "i",
    "s",
    "small",
    "span",
    "strong",
    "sub",
    "sup",
    "u",
}

# Elements that have no end tag.
VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}

# Elements whose content is not rendered as text.
INVISIBLE_TAGS = {
    "audio",
    "canvas",
    "datalist",
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "object",
    "script",
    "select",
    "style",
    "svg",
    "template",
    "textarea",
    "title",
    "video",
}

# Elements that span the whole page; the empty string is the parser's synthetic root.
ROOT_TAGS = {"", "html", "body"}

# Elements that indicate boilerplate.
BOILERPLATE_TAGS = {
    "aside",
    "button",
    "dialog",
    "footer",
    "form",
    "menu",
    "nav",
    "search",
}

# ARIA roles that indicate boilerplate.
BOILERPLATE_ROLES = {
    "alert",
    "alertdialog",
    "banner",
    "complementary",
    "contentinfo",
    "dialog",
    "form",
    "menu",
    "menubar",
    "navigation",
    "search",
}

# Class/id keywords that suggest boilerplate but are also common words.
AMBIGUOUS_NAMES = {
    "advertising",
    "aside",
    "banner",
    "consent",
    "cookie",
    "cookies",
    "copyright",
    "menu",
    "modal",
    "notice",
    "recommended",
    "related",
    "replies",
    "reply",
    "share",
    "sharing",
    "social",
    "sponsor",
}

# All class/id keywords that indicate boilerplate.
BOILERPLATE_NAMES = AMBIGUOUS_NAMES | {
    "ad",
    "ads",
    "adsbygoogle",
    "advert",
    "advertisement",
    "adverts",
    "breadcrumb",
    "breadcrumbs",
    "comment",
    "comments",
    "disclaimer",
    "footer",
    "gdpr",
    "header",
    "login",
    "masthead",
    "nav",
    "navbar",
    "navigation",
    "newsletter",
    "pager",
    "pagination",
    "popup",
    "promo",
    "sidebar",
    "signup",
    "sponsored",
    "subscribe",
    "toolbar",
    "topbar",
    "widget",
}

# Class/id tokens that describe only position or structure, not topic.
LAYOUT_NAMES = {
    "area",
    "article",
    "articles",
    "bar",
    "block",
    "body",
    "bottom",
    "box",
    "button",
    "buttons",
    "container",
    "content",
    "entry",
    "form",
    "icons",
    "inner",
    "item",
    "items",
    "left",
    "link",
    "links",
    "list",
    "main",
    "page",
    "panel",
    "post",
    "posts",
    "primary",
    "reader",
    "right",
    "secondary",
    "section",
    "site",
    "slot",
    "stories",
    "text",
    "thread",
    "tools",
    "top",
    "unit",
    "user",
    "wrap",
    "wrapper",
}

# Tokens that cancel a keyword match because it refers to something else, as in "has-sidebar".
QUALIFIERS = {"category", "has", "no", "tag", "with", "without"}

# Elements with an optional end tag, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
