"""Word lists and alphabets for detecting personal names and generating pseudonyms."""

# Common given names by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amélie Anna Barbara Camille Carmen Chloé Elena Elizabeth Emily Emma Hannah Helga "
        "Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria Marie Mary María "
        "Monika Nancy Olivia Patricia Sarah Sofia Sophie Susan Ursula"
    ).split(),
    ("latin", "male"): (
        "Andrew Antonio Carlos Charles Daniel David Diego François George Hans Henry Jacques James "
        "Javier John Joseph José Juan Jürgen Klaus Louis Lukas Manuel Matthew Michael Miguel Paul "
        "Peter Pierre Richard Robert Stefan Steven Thomas William Wolfgang"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    ("greek", "male"): "Γεώργιος Δημήτρης Ιωάννης Κωνσταντίνος Νίκος Χρήστος".split(),
}

# Honorifics. A capitalised word following one is treated as a name.
TITLES = "Dr Frau Herr Miss Mme Mr Mrs Ms Prof Sr Sra г-жа г-н".split()

# Surname suffixes that indicate gender.
GENDERED_ENDINGS = (
    "eva ova ová ska ski ev ov ева ина ова ская ский ев ин ов ας ης ος ου".split()
)

# Regex character classes mapped to their lowercase replacement characters. The first matching
# class is used. Letters from unlisted scripts fall back to Latin.
ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouyà-æè-ïò-öø-ýÿ]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    "[αεηιουωάέήίόύώ]": "αεηιο",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхчш",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": "ابتجحدرسعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטילמנסעפקרשת",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴明华文平安",
    r"\p{IsHangul}": "김이박최정강조윤장임민서준",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそ",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソ",
    r"\p{L}": "bcdfghklmnprstvwz",
}
