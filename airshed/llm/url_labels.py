"""A small seed dataset of labelled URLs to train on until you have labels of your own.

All URLs are synthetic and use reserved domains. Every name is combined with the same subdomains, top-level domains
and neutral paths, so that a model learns from the keywords rather than from the URL structure.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.literals import literal_table

# Gambling, adult content, drugs and counterfeits, advertising and tracking, spam, scams and piracy.
_BLOCKED_NAMES = """
    royal-casino casino-bonus livecasino online-casino24 lucky-slots jackpot-slots poker-stakes win-poker
    sports-betting best-bets instant-bets bet-and-win lotto-jackpot bingo-cash gambling-hall roulette-king free-spins
    adult-videos hot-adult adult-dating xxx-tube xxx-cams free-porn porn-clips sexy-singles sex-chat escort-girls
    nude-pics erotic-cams
    discount-pills diet-pills pills-online cheap-meds viagra-shop cialis-cheap no-prescription steroids-4u
    cheap-replica replica-bags
    ads ads-server popup-ads adclick ad-tracker click-track track-pixel tracking-beacon banner-exchange
    affiliate-clicks popunder
    spam-mailer bulk-spam comment-spam link-farm content-farm click-farm seo-backlinks buy-followers keyword-doorway
    free-money easy-cash-now payday-loans crypto-doubler free-giftcards you-win-prize verify-account phishing-kit
    malware-drop warez-downloads keygen-crack pirate-torrents
""".split()

# News, education, public services, hobbies and business, then neutral names and hard negatives that share harmless
# words with the blocked names.
_ALLOWED_NAMES = """
    daily-news city-herald morning-post local-gazette zeitung journal noticias
    science-journal physics-notes open-textbooks university public-library history-museum encyclopedia dictionary
    school language-course astronomy docs developer source-code linux-manual python-recipes data-blog
    town-council government court-records statistics-office charity weather-service air-quality maps rail-timetable
    hospital medical-research family-health nutrition-facts animal-shelter green-energy
    travel-diary mountain-hiking home-cooking bread-baking garden-tips bird-watching ocean-life poetry book-reviews
    film-critic jazz-music art-gallery theatre photo-club football-club chess-openings cycling running-coach
    woodworking community-forum questions
    hardware-store furniture bakery software-company savings-bank small-business organic-growers
    miller johansson tanaka okafor rivera schmidt dubois qelvori brantix lumora nordhaven
    free-software freedom-archive winter-sports window-repair alphabet-games roads-authority essex-history
    online-courses royal-society live-concerts best-practices instant-noodles concert-hall nature-videos hot-springs
    tube-amplifiers paper-clips support-chat girls-choir book-shop mail-server pixel-art stock-exchange dairy-farm
    easy-knitting nobel-prize first-aid-kit
""".split()

_URL_TEMPLATES = (
    "https://{}.example.com/",
    "https://www.{}.example.org/en/4410",
    "http://m.{}.example.net/de/731.html",
    "https://blog.{}.example.com/fr/2026/",
    "https://www.{}.example.net/es/58",
    "https://sites.example.org/{}/index.html",
)


def _iter_labelled_urls() -> Iterator[dict]:
    for blocked, names in ((True, _BLOCKED_NAMES), (False, _ALLOWED_NAMES)):
        yield from (
            {"url": template.format(name), "blocked": blocked}
            for name in names
            for template in _URL_TEMPLATES
        )


def build_seed_labels(spark: SparkSession) -> DataFrame:
    """Return about a thousand training rows, each with a `url` and its `blocked` label."""
    return literal_table(spark, _iter_labelled_urls(), "url string, blocked boolean")
