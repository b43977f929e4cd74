"""Common names, titles and alphabets used to detect and replace person names."""

# Given and family names by script and gender. Latin family names have no gender.
NAMES = {
    "Latin/female given": """
        Alice Amanda Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima
        Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucía Margaret Maria María
        Marie Mary Monika Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan""",
    "Latin/male given": """
        Ahmed Alejandro Andreas Andrew Antonio Bob Carlos Charles Daniel David François George Hans
        Henry Jacques James Javier John Jorge José Joseph Juan Klaus Louis Lukas Michael Miguel
        Mohammed Nicolas Paul Peter Pierre Richard Robert Stefan Thomas William Wolfgang""",
    "Latin/family": """
        Becker Bernard Brown Clark Davis Dubois Durand Fernández Fischer García Gómez Hoffmann Jones
        Khan Lambert López Meyer Miller Moreau Nguyen Patel Pérez Rossi Schmidt Taylor Weber""",
    "Cyrillic/female given": """
        Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна""",
    "Cyrillic/male given": """
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей""",
    "Cyrillic/female family": "Волкова Иванова Козлова Кузнецова Морозова Петрова Попова Соколова",
    "Cyrillic/family": "Волков Иванов Козлов Кузнецов Морозов Петров Попов Соколов",
    "Greek/female given": "Άννα Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία",
    "Greek/male given": "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Πέτρος Χρήστος",
    "Greek/female family": "Βλάχου Γιαννοπούλου Μακρή Παπαδάκη Παπαδοπούλου",
    "Greek/family": "Βλάχος Γιαννόπουλος Μακρής Παπαδάκης Παπαδόπουλος",
}

# Suffixes of female family names in Russian and Greek.
FEMALE_ENDINGS = "ова ева ёва ина ая ου ού η ή"

# Honorifics in English, German, French, Spanish, Russian and Greek.
TITLES = """
    Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra Srta
    господин госпожа г-н г-жа κύριος κυρία"""

ALPHABETS = {
    "Latin": "abcdefghijklmnopqrstuvwxyz",
    "Cyrillic": "абвгдежзиклмнопрстуфхцчшэюя",
    "Greek": "αβγδεζηθικλμνξοπρτυφχψω",
}
